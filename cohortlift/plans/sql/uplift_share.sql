SELECT country_name, platform, join_date, share FROM share
