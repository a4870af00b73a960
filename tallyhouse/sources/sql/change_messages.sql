SELECT *,
       CASE WHEN payload IS NULL THEN 'null'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN (body ->> '$.database') IS DISTINCT FROM 'shop' THEN 'foreign'
            WHEN source_table IS NOT NULL AND type IS NOT NULL AND ts IS NOT NULL
                 AND json_type(data) = 'OBJECT' AND len(json_keys(data)) > 0 THEN 'ok'
            ELSE 'incomplete' END AS outcome
FROM (
    SELECT *,
           body ->> '$.table' AS source_table,
           body ->> '$.type' AS type,
           TRY_CAST(regexp_extract(body ->> '$.ts', '^\d{1,10}$') AS BIGINT) AS ts,
           body -> '$.data' AS data,
           body -> '$.old' AS old
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM ods_db)
)
