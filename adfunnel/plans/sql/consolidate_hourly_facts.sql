-- Spend sums of whole bids are whole numbers, so the half-up mean is exact in integers.
SELECT job_id, dates, hours, disqualified_application, qualified_application, conversion, company_id,
       group_id, campaign_id, publisher_id,
       CASE WHEN spend_hour IS NOT NULL AND bid_clicks > 0
            THEN sign(spend_hour) * ((200 * abs(CAST(spend_hour AS BIGINT)) + bid_clicks) // (2 * bid_clicks)) / 100.0 END AS bid_set,
       clicks, spend_hour, sources, updated_at
FROM (SELECT job_id, dates, hours, company_id, group_id, campaign_id, publisher_id,
             sum(disqualified_application) AS disqualified_application, sum(qualified_application) AS qualified_application,
             sum(conversion) AS conversion, sum(clicks) AS clicks, sum(spend_hour) AS spend_hour,
             sum(CASE WHEN spend_hour IS NOT NULL THEN clicks END) AS bid_clicks,
             max(sources) AS sources, max(updated_at) AS updated_at
      FROM (SELECT DISTINCT * FROM hourly_facts)
      GROUP BY job_id, dates, hours, company_id, group_id, campaign_id, publisher_id)
