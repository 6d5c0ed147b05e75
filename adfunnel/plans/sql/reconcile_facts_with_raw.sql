-- DuckDB dialect; tables are views named after the project's tables.
WITH r AS (
    SELECT CAST(ts AS DATE) AS dates,
           count(DISTINCT create_time) FILTER (WHERE custom_track = 'click') AS raw_clicks,
           count(DISTINCT create_time) FILTER (WHERE custom_track = 'conversion') AS raw_conversion,
           count(DISTINCT create_time) FILTER (WHERE custom_track = 'qualified') AS raw_qualified,
           count(DISTINCT create_time) FILTER (WHERE custom_track = 'unqualified') AS raw_unqualified
    FROM (SELECT * FROM (SELECT create_time, CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts, job_id, custom_track, bid, publisher_id, campaign_id, group_id, uid FROM tracking) WHERE ts IS NOT NULL AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')) GROUP BY 1
), f AS (
    SELECT dates, sum(clicks) AS fact_clicks, sum(conversion) AS fact_conversion,
           sum(qualified_application) AS fact_qualified, sum(disqualified_application) AS fact_unqualified
    FROM hourly_facts GROUP BY dates
)
SELECT dates, coalesce(raw_clicks, 0) AS raw_clicks, coalesce(fact_clicks, 0) AS fact_clicks,
       coalesce(raw_conversion, 0) AS raw_conversion, coalesce(fact_conversion, 0) AS fact_conversion,
       coalesce(raw_qualified, 0) AS raw_qualified, coalesce(fact_qualified, 0) AS fact_qualified,
       coalesce(raw_unqualified, 0) AS raw_unqualified, coalesce(fact_unqualified, 0) AS fact_unqualified
FROM r FULL OUTER JOIN f USING (dates)
