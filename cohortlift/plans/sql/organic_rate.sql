SELECT country_name, platform, join_date, org_installs, dau, rate FROM rate
