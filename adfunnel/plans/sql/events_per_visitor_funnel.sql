-- DuckDB dialect; tables are views named after the project's tables.
WITH t AS (
    SELECT DISTINCT ON (create_time) create_time, uid, custom_track,
           CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM visitor_events
    WHERE uid <> '' AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
), g AS (
    SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS begins
    FROM t WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY uid ORDER BY ts, create_time)
), n AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY uid ORDER BY ts, create_time ROWS UNBOUNDED PRECEDING) AS session FROM g
), a AS (
    SELECT *, count(*) FILTER (custom_track IN ('qualified', 'unqualified'))
        OVER (PARTITION BY uid, session ORDER BY ts, create_time ROWS UNBOUNDED PRECEDING) AS applications FROM n
)
SELECT uid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       list(custom_track ORDER BY ts, create_time) AS sequence,
       CASE WHEN max(applications) > 0 THEN count(*) FILTER (custom_track = 'click' AND applications = 0) END AS clicks_to_application
FROM a GROUP BY uid, session
