SELECT country_name, platform, join_date, CAST(row_number() OVER (PARTITION BY country_name, platform, join_date ORDER BY y) AS INTEGER) AS x, y FROM (SELECT DISTINCT country_name, platform, join_date, arpi AS y FROM arpi WHERE arpi IS NOT NULL) d
