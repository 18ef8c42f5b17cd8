-- standalone
WITH days AS (
    SELECT DISTINCT c.country_name, a.platform, a.user_id, a.activity_date
    FROM activity a JOIN countries c ON a.country_code = upper(c.country_code)
    WHERE c.country_name IS NOT NULL AND a.platform IS NOT NULL
),
players AS (
    SELECT country_name, platform, user_id, week::DATE AS week_start,
           bool_or(activity_date BETWEEN week AND week + INTERVAL 6 DAY) AS now,
           bool_or(activity_date BETWEEN week - INTERVAL 7 DAY AND week - INTERVAL 1 DAY) AS last_week,
           bool_or(activity_date < week) AS ever
    FROM days, range(DATE '2024-01-24', DATE '2024-05-01', INTERVAL 7 DAY) weeks(week)
    GROUP BY ALL
)
SELECT country_name, platform, week_start, count(*) FILTER (now) AS active, count(*) FILTER (now AND NOT ever) AS new_players,
       count(*) FILTER (now AND last_week) AS retained, count(*) FILTER (now AND ever AND NOT last_week) AS returned,
       count(*) FILTER (last_week AND NOT now) AS lapsed
FROM players GROUP BY ALL HAVING count(*) FILTER (now OR last_week) > 0
