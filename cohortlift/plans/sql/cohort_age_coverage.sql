SELECT country_name, platform, age, count(*) AS n_cohorts,
       count(*) FILTER (WHERE max_date - join_date >= age) AS n_reached, count(arpi) AS n_with_value
FROM arpi CROSS JOIN tmax
WHERE age BETWEEN 1 AND 97
GROUP BY ALL
