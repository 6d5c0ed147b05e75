-- DuckDB dialect; tables are views named after the project's tables.
SELECT dates,
       coalesce(nullif(concat_ws('+', CASE WHEN grouping(publisher_id) = 0 THEN 'publisher' END, CASE WHEN grouping(campaign_id) = 0 THEN 'campaign' END,
                                 CASE WHEN grouping(group_id) = 0 THEN 'group' END), ''), 'all') AS level,
       publisher_id, campaign_id, group_id,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversion) AS BIGINT) AS conversion,
       CAST(sum(qualified_application) AS BIGINT) AS qualified_application, CAST(sum(disqualified_application) AS BIGINT) AS disqualified_application,
       sum(spend_hour) AS spend
FROM hourly_facts
GROUP BY GROUPING SETS ((dates), (dates, publisher_id), (dates, campaign_id), (dates, group_id), (dates, publisher_id, campaign_id),
                        (dates, publisher_id, group_id), (dates, campaign_id, group_id), (dates, publisher_id, campaign_id, group_id))
