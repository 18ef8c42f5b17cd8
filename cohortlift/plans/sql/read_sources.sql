-- standalone
SELECT 'activity' AS table_name, (SELECT count(*) FROM activity) AS n_rows, 6 AS n_columns
UNION ALL SELECT 'countries', (SELECT count(*) FROM countries), 2
UNION ALL SELECT 'installs', (SELECT count(*) FROM installs), 11
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases), 5
UNION ALL SELECT 'guild_joins', (SELECT count(*) FROM guild_joins), 2
UNION ALL SELECT 'ad_spend', (SELECT count(*) FROM ad_spend), 6
