SELECT country_name, platform, join_date, age, active FROM retention
