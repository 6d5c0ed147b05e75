-- DuckDB dialect; tables are views named after the project's tables.
WITH landed AS (
    SELECT *, make_timestamp((CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10) AS landed_at
    FROM visitor_events
),
valid AS (
    SELECT DISTINCT ON (create_time) create_time, uid, job_id, custom_track, landed_at,
           CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS t
    FROM landed
    WHERE uid <> '' AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND t IS NOT NULL AND t >= landed_at - INTERVAL 1 HOUR
),
begun AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY uid ORDER BY t, create_time) > INTERVAL 30 MINUTE, true) AS first FROM valid
),
numbered AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY uid ORDER BY t, create_time ROWS UNBOUNDED PRECEDING) AS session FROM begun)
SELECT uid, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       count(*) FILTER (custom_track = 'click') AS clicks,
       bool_or(custom_track IN ('qualified', 'unqualified')) AS applied,
       arg_max(job_id, {'t': t, 'id': create_time}) AS last_job_id
FROM numbered GROUP BY uid, session
HAVING max(t) + INTERVAL 90 MINUTE < (SELECT max(landed_at) FROM landed)
