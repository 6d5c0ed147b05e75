-- DuckDB dialect; tables are views named after the project's tables.
WITH h AS (
    SELECT publisher_id, CAST(dates AS TIMESTAMP) + hours * INTERVAL 1 HOUR AS hour_start,
           CAST(sum(clicks) AS DOUBLE) AS clicks, coalesce(sum(spend_hour), 0) AS spend
    FROM hourly_facts GROUP BY ALL
), grid AS (
    SELECT publisher_id, unnest(generate_series(min(hour_start), (SELECT max(hour_start) FROM h), INTERVAL 1 HOUR)) AS hour_start
    FROM h GROUP BY publisher_id
), filled AS (
    SELECT g.publisher_id, g.hour_start, coalesce(h.clicks, 0) AS clicks, coalesce(h.spend, 0) AS spend
    FROM grid g LEFT JOIN h ON g.hour_start = h.hour_start AND g.publisher_id IS NOT DISTINCT FROM h.publisher_id
), m AS (
    SELECT publisher_id, hour_start, 'clicks' AS measure, clicks AS value FROM filled
    UNION ALL SELECT publisher_id, hour_start, 'spend', spend FROM filled
), past AS (
    SELECT a.publisher_id, a.hour_start, a.measure, a.value, avg(b.value) AS level, stddev_pop(b.value) AS spread
    FROM m a JOIN m b ON a.publisher_id IS NOT DISTINCT FROM b.publisher_id AND a.measure = b.measure
        AND b.hour_start < a.hour_start AND b.hour_start >= a.hour_start - INTERVAL 7 DAY AND hour(a.hour_start) = hour(b.hour_start)
    GROUP BY ALL HAVING count(*) = 7
)
SELECT *, CASE WHEN value > level THEN 'high' ELSE 'low' END AS direction
FROM past WHERE abs(value - level) > 3 * spread + 1e-9 * abs(level)
