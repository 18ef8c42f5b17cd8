-- standalone
WITH rolled AS (
    SELECT country_name, platform, day::DATE AS day, count(DISTINCT user_id) FILTER (activity_date = day) AS dau,
           count(DISTINCT user_id) FILTER (activity_date > day - INTERVAL 7 DAY) AS wau, count(DISTINCT user_id) AS mau
    FROM range(DATE '2024-04-30' - INTERVAL 97 DAY, DATE '2024-05-01', INTERVAL 1 DAY) days(day)
    JOIN (SELECT DISTINCT c.country_name, a.platform, a.user_id, a.activity_date
          FROM activity a JOIN countries c ON a.country_code = upper(c.country_code)
          WHERE c.country_name IS NOT NULL AND a.platform IS NOT NULL)
      ON activity_date <= day AND activity_date > day - INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT *, dau / mau AS stickiness FROM rolled
