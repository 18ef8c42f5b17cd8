-- standalone
SELECT DISTINCT user_id, activity_date FROM activity WHERE user_id IN (SELECT user_id FROM activity WHERE activity_date = join_date)
