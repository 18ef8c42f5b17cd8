SELECT country_name, platform, join_date, age, arpi FROM arpi
