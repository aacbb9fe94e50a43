-- The shapes of distance and duration, and how many values of each cleaning cannot read.
WITH cells AS (
    SELECT 'distance' AS column_name, distance AS text, ['km'] AS units FROM runner_orders
    UNION ALL SELECT 'duration', duration, ['minutes', 'mins', 'minute'] FROM runner_orders
),
stripped AS (
    SELECT
        *, trim(list_reduce(units, lambda rest, unit: replace(rest, unit, ''), text), ' ') AS number
    FROM cells
    WHERE text IS NOT NULL
)
SELECT
    column_name,
    regexp_replace(text, '\d+', '9', 'g') AS shape,
    count(*) AS row_count,
    count(*) FILTER (
        NOT regexp_full_match(number, '[+-]?\d+(\.\d+)?')
        OR TRY_CAST(TRY_CAST(number AS DECIMAL(18, 0)) AS INTEGER) IS NULL
    ) AS lost_count,
    min(text) AS example
FROM stripped
GROUP BY ALL
