-- DuckDB dialect; tables are views named after the project's tables.
WITH valid AS (
    SELECT DISTINCT ON (create_time) create_time, uid, job_id, custom_track, publisher_id,
           CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS t
    FROM visitor_events
    WHERE uid <> '' AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND t IS NOT NULL
),
seen AS (SELECT DISTINCT publisher_id, CAST(t AS DATE) AS day, uid FROM valid)
SELECT d.publisher_id, d.day,
       count(DISTINCT s.uid) FILTER (s.day = d.day) AS visitors_1d,
       count(DISTINCT s.uid) FILTER (s.day > d.day - 7) AS visitors_7d,
       count(DISTINCT s.uid) AS visitors_30d
FROM (SELECT DISTINCT publisher_id, day FROM seen) d
JOIN seen s ON s.publisher_id IS NOT DISTINCT FROM d.publisher_id AND s.day <= d.day AND s.day > d.day - 30
GROUP BY ALL
