SELECT country_name, platform, join_date, age, paid_rev FROM revenue
