-- standalone
SELECT a.activity_date, a.user_id, a.join_date, a.country_code, a.platform, l.country_name FROM activity a LEFT JOIN (SELECT upper(country_code) AS code, country_name FROM countries) l ON a.country_code = l.code
