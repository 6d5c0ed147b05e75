-- DuckDB dialect; tables are views named after the project's tables.
WITH valid AS (
    SELECT DISTINCT ON (create_time) create_time, uid, job_id, custom_track, publisher_id,
           CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS t
    FROM visitor_events
    WHERE uid <> '' AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND t IS NOT NULL
),
seen AS (
    SELECT *, last_value(CASE WHEN custom_track = 'click' THEN {'id': create_time, 't': t, 'job': job_id, 'publisher': publisher_id} END IGNORE NULLS)
              OVER (PARTITION BY uid ORDER BY t, create_time ROWS UNBOUNDED PRECEDING) AS click
    FROM valid
)
SELECT create_time, uid, job_id, custom_track, t AS event_time, click.id AS click_create_time, click.t AS click_time,
       click.job AS click_job_id, click.publisher AS publisher_id
FROM seen WHERE custom_track IN ('qualified', 'unqualified')
