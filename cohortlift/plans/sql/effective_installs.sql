SELECT country_name, platform, join_date, installs, effective FROM share
