WITH matched AS (
    SELECT feed, epoch_us(arrived_at) AS arrived,
           regexp_extract(payload, '^("(?:[^"]|"")*"|[^",\r\n]*),("(?:[^"]|"")*"|[^",\r\n]*)$', ['id', 'value']) AS raw
    FROM (SELECT 'name' AS feed, * FROM name_feed UNION ALL SELECT 'age', * FROM age_feed)
), lines AS (
    SELECT feed, arrived,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN [raw.id, raw.value]] AS fields,
           fields[1] AS id,
           fields[2] AS value
    FROM matched
), ages AS (
    SELECT id, arrived, @int32(value) AS age FROM lines WHERE feed = 'age' AND (value IS NULL OR age IS NOT NULL)
)
SELECT named.id, named.value AS name, age
FROM lines named
LEFT JOIN ages ON ages.id = named.id AND abs(ages.arrived - named.arrived) <= 10000000
WHERE named.feed = 'name' AND named.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY named.id ORDER BY named.arrived DESC, name DESC NULLS LAST, ages.arrived DESC, age DESC NULLS LAST
) = 1
