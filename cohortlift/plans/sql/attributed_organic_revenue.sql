SELECT country_name, platform, join_date, age, attributed FROM arpi
