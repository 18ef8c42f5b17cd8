SELECT country_name, platform, join_date, org_installs FROM org_installs
