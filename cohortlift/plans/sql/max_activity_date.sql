-- standalone
SELECT max(activity_date) AS max_date FROM activity
