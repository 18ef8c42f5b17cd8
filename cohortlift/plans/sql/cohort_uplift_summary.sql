SELECT country_name, platform, join_date, installs, org_installs, dau, retained, uplift, share FROM share
