SELECT country_name, platform, age AS x, mean_arpi AS y FROM mean_curve
