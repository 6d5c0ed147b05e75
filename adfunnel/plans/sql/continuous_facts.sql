-- The continuous load when the whole raw table is one micro-batch: every valid event,
-- stamped with the newest valid event time. DuckDB dialect.
WITH parsed AS (
    SELECT CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts,
           job_id, custom_track, bid, campaign_id, group_id, publisher_id
    FROM tracking
),
marks AS (
    SELECT TIMESTAMP '0001-01-01 00:00:00' AS lo,
           (SELECT max(ts) FROM parsed WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')) AS hi
),
w AS (
    SELECT p.* FROM parsed p, marks m
    WHERE p.job_id IS NOT NULL AND p.ts > m.lo AND p.ts <= m.hi
),
c AS (
    SELECT CAST(ts AS DATE) AS date, hour(ts) AS hour, job_id, publisher_id, campaign_id, group_id,
           sum(bid) AS s, count(bid) AS nb, count(*) AS click
    FROM w WHERE custom_track = 'click' GROUP BY ALL
),
v AS (
    SELECT CAST(ts AS DATE) AS date, hour(ts) AS hour, job_id, publisher_id, campaign_id, group_id, count(*) AS conversion
    FROM w WHERE custom_track = 'conversion' GROUP BY ALL
),
q AS (
    SELECT CAST(ts AS DATE) AS date, hour(ts) AS hour, job_id, publisher_id, campaign_id, group_id, count(*) AS qualified
    FROM w WHERE custom_track = 'qualified' GROUP BY ALL
),
u AS (
    SELECT CAST(ts AS DATE) AS date, hour(ts) AS hour, job_id, publisher_id, campaign_id, group_id, count(*) AS unqualified
    FROM w WHERE custom_track = 'unqualified' GROUP BY ALL
),
merged AS (
    SELECT * FROM c
    FULL OUTER JOIN v USING (date, hour, job_id, publisher_id, campaign_id, group_id)
    FULL OUTER JOIN q USING (date, hour, job_id, publisher_id, campaign_id, group_id)
    FULL OUTER JOIN u USING (date, hour, job_id, publisher_id, campaign_id, group_id)
)
SELECT merged.job_id,
       merged.date AS dates,
       CAST(merged.hour AS INTEGER) AS hours,
       coalesce(unqualified, 0) AS disqualified_application,
       coalesce(qualified, 0) AS qualified_application,
       coalesce(conversion, 0) AS conversion,
       j.company_id,
       merged.group_id,
       merged.campaign_id,
       merged.publisher_id,
       CASE WHEN nb > 0 THEN sign(s) * ((200 * abs(s) + nb) // (2 * nb)) / 100.0 END AS bid_set,
       coalesce(click, 0) AS clicks,
       CAST(s AS DOUBLE) AS spend_hour,
       'Cassandra' AS sources,
       (SELECT hi FROM marks) AS updated_at
FROM merged
LEFT JOIN job j ON j.id = merged.job_id
