SELECT country_name, platform, CAST(row_number() OVER (PARTITION BY country_name, platform ORDER BY mean_arpi, age) AS INTEGER) AS x, mean_arpi AS y, age FROM mean_curve
