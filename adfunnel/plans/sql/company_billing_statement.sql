-- DuckDB dialect; tables are views named after the project's tables.
WITH c AS (
    SELECT DISTINCT ON (create_time) create_time, job_id, CAST(bid AS DOUBLE) AS bid,
           CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM tracking WHERE job_id IS NOT NULL AND custom_track = 'click'
), owned AS (
    SELECT c.*, o.company_id,
           row_number() OVER (PARTITION BY create_time ORDER BY o.valid_from DESC NULLS LAST, o.company_id DESC NULLS LAST) AS choice
    FROM c LEFT JOIN job_owners o ON o.job_id = c.job_id AND CAST(o.valid_from AS TIMESTAMP) <= c.ts
        AND (o.valid_to IS NULL OR c.ts < CAST(o.valid_to AS TIMESTAMP))
    WHERE c.ts IS NOT NULL
)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, company_id, job_id, count(*) AS clicks, sum(bid) AS spend
FROM owned WHERE choice = 1 GROUP BY ALL
