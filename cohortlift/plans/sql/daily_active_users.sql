SELECT country_name, platform, activity_date, dau FROM dau
