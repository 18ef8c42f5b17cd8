SELECT a.country_name, a.platform, a.join_date, a.age,
  CASE WHEN a.age > t.max_date - a.join_date THEN NULL ELSE coalesce(a.arpi, 0) END AS arpi
FROM arpi a CROSS JOIN tmax t
