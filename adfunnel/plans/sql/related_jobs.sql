-- DuckDB dialect; tables are views named after the project's tables.
WITH valid AS (
    SELECT DISTINCT ON (create_time) create_time, uid, job_id, custom_track, publisher_id,
           CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS t
    FROM visitor_events
    WHERE uid <> '' AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND t IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.uid, a.job_id, b.job_id AS related_job_id
    FROM valid a JOIN valid b ON a.uid = b.uid AND a.job_id <> b.job_id AND b.t BETWEEN a.t - INTERVAL 30 MINUTE AND a.t + INTERVAL 30 MINUTE
    WHERE a.custom_track = 'click' AND b.custom_track = 'click'
),
counts AS (SELECT job_id, related_job_id, count(*) AS visitors FROM pairs GROUP BY ALL)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY visitors DESC, related_job_id) AS rank, related_job_id, visitors
FROM counts QUALIFY rank <= 10
