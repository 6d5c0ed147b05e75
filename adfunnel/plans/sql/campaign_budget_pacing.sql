-- DuckDB dialect; tables are views named after the project's tables.
WITH clicks AS (
    SELECT DISTINCT ON (create_time) create_time, campaign_id, coalesce(bid, 0) AS bid,
           CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS t
    FROM tracking
    WHERE job_id IS NOT NULL AND campaign_id IS NOT NULL AND custom_track = 'click' AND t IS NOT NULL
),
running AS (
    SELECT *, CAST(date_trunc('month', t) AS DATE) AS month,
           sum(bid) OVER w AS spent, row_number() OVER w AS place
    FROM clicks WINDOW w AS (PARTITION BY date_trunc('month', t), campaign_id ORDER BY t, create_time ROWS UNBOUNDED PRECEDING)
),
budgets AS (SELECT month, sum(bid) / count(DISTINCT campaign_id) AS budget FROM running GROUP BY month)
SELECT month, campaign_id, any_value(budget) AS budget, CAST(sum(bid) AS DOUBLE) AS spend,
       arg_min(t, place) FILTER (spent > budget) AS passed_at, arg_min(create_time, place) FILTER (spent > budget) AS passed_by,
       coalesce(count(*) - min(place) FILTER (spent > budget), 0) AS clicks_after
FROM running JOIN budgets USING (month) GROUP BY month, campaign_id
