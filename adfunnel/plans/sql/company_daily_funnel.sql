SELECT dates, company_id, sum(clicks) AS clicks, sum(conversion) AS conversion,
       sum(qualified_application) AS qualified_application, sum(disqualified_application) AS disqualified_application,
       sum(spend_hour) AS spend, count(DISTINCT job_id) AS jobs
FROM hourly_facts GROUP BY dates, company_id
