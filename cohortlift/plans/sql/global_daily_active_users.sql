-- standalone
SELECT activity_date, count(DISTINCT user_id) AS dau FROM activity WHERE activity_date >= DATE '2024-04-30' - 97 GROUP BY activity_date
