SELECT g.country_name, g.platform, g.join_date, g.age, count(DISTINCT CASE WHEN f.channel <> 'organic' THEN f.user_id END) AS active FROM grid g LEFT JOIN facts f ON f.country_name = g.country_name AND f.platform = g.platform AND f.join_date = g.join_date AND f.age = g.age GROUP BY ALL
