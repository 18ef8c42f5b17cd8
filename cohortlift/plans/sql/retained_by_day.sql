SELECT country_name, platform, join_date, retained FROM retained
