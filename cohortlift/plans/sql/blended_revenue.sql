SELECT country_name, platform, join_date, age, blended FROM arpi
