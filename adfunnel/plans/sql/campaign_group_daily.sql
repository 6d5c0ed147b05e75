SELECT dates, campaign_id, group_id, sum(clicks) AS clicks, sum(conversion) AS conversion,
       sum(qualified_application) AS qualified_application, sum(disqualified_application) AS disqualified_application,
       sum(spend_hour) AS spend
FROM hourly_facts GROUP BY dates, campaign_id, group_id
