SELECT v.country_name, v.platform, v.join_date, v.age,
  CASE WHEN v.org_rev IS NULL AND m.max_purchase_date - v.join_date >= v.age THEN 0 ELSE v.org_rev END AS org_rev,
  CASE WHEN v.paid_rev IS NULL AND m.max_purchase_date - v.join_date >= v.age THEN 0 ELSE v.paid_rev END AS paid_rev
FROM revenue v CROSS JOIN (SELECT max(CAST(timezone('UTC', purchase_ts) AS DATE)) AS max_purchase_date FROM purchases) m
