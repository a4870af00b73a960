SELECT *,
       CASE WHEN payload IS NULL THEN 'null'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN mid IS NULL THEN 'no_mid'
            WHEN ts IS NULL THEN 'bad_ts' END AS reason
FROM (
    SELECT *,
           body ->> '$.common.mid' AS mid,
           TRY_CAST(regexp_extract(body ->> '$.ts', '^\d{1,13}$') AS BIGINT) AS ts
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM ods_log)
)
