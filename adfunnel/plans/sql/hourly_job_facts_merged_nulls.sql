-- DuckDB dialect; tables are views named after the project's tables.
WITH w AS (
    SELECT CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts, job_id, custom_track, CAST(bid AS DOUBLE) AS bid, campaign_id, group_id, publisher_id
    FROM tracking WHERE job_id IS NOT NULL
), m AS (SELECT coalesce((SELECT max(updated_at AT TIME ZONE 'UTC') FROM hourly_facts), TIMESTAMP '1970-01-01 23:59:59') AS lo, (SELECT max(CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END) FROM tracking) AS hi),
ev AS (SELECT w.* FROM w, m WHERE w.ts > m.lo AND w.ts <= m.hi)

, g AS (
    SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, job_id, publisher_id, campaign_id, group_id,
           count(*) FILTER (WHERE custom_track = 'click') AS clicks,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application,
           sum(bid) FILTER (WHERE custom_track = 'click') AS s,
           count(bid) FILTER (WHERE custom_track = 'click') AS nb
    FROM ev WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified') GROUP BY ALL
)
SELECT g.job_id, date AS dates, hour AS hours, disqualified_application, qualified_application, conversion, j.company_id,
       group_id, campaign_id, publisher_id, CASE WHEN nb > 0 THEN sign(s) * ((200 * abs(CAST(s AS BIGINT)) + nb) // (2 * nb)) / 100.0 END AS bid_set, clicks, s AS spend_hour,
       'Cassandra' AS sources, (SELECT hi FROM m) AS updated_at
FROM g LEFT JOIN job j ON j.id = g.job_id
