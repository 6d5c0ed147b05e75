SELECT dates, hours, job_id, sum(clicks) AS clicks, sum(conversion) AS conversion,
       sum(qualified_application) AS qualified_application, sum(disqualified_application) AS disqualified_application,
       CASE WHEN sum(clicks) <> 0 THEN sum(conversion) / sum(clicks) END AS conversion_rate
FROM hourly_facts GROUP BY dates, hours, job_id
