SELECT country_name, platform, join_date, retained, uplift FROM uplift
