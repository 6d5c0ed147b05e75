-- DuckDB dialect; tables are views named after the project's tables.
SELECT * FROM (
    SELECT create_time, ts, job_id, custom_track,
           CASE WHEN job_id IS NULL THEN 'no_job'
                WHEN ts IS NULL THEN 'no_time'
                WHEN (CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'bad_time'
                WHEN custom_track IS NULL OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'unknown_type' END AS reason
    FROM tracking) WHERE reason IS NOT NULL
