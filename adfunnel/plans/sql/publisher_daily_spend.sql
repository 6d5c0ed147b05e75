SELECT dates, publisher_id, clicks, conversion, spend,
       CASE WHEN clicks <> 0 THEN spend / clicks END AS cost_per_click,
       CASE WHEN conversion <> 0 THEN spend / conversion END AS cost_per_conversion
FROM (SELECT dates, publisher_id, sum(clicks) AS clicks, sum(conversion) AS conversion, sum(spend_hour) AS spend
      FROM hourly_facts GROUP BY dates, publisher_id)
