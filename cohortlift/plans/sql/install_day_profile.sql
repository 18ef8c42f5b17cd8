SELECT user_id, join_date, country_code, platform, country_name FROM install_day
