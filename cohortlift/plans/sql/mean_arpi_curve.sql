SELECT country_name, platform, age, mean_arpi, n_cohorts FROM mean_curve
