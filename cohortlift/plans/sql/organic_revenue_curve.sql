SELECT country_name, platform, join_date, age, org_rev FROM revenue
