SELECT dates, job_id, sum(clicks) AS clicks, sum(conversion) AS conversion,
       sum(qualified_application) AS qualified_application, sum(disqualified_application) AS disqualified_application,
       sum(qualified_application) + sum(disqualified_application) AS applications, sum(spend_hour) AS spend
FROM hourly_facts GROUP BY dates, job_id
