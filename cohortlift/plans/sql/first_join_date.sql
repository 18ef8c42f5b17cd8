-- standalone
SELECT user_id, min(join_date) AS join_date, count(DISTINCT join_date) AS n_join_dates FROM activity GROUP BY user_id
