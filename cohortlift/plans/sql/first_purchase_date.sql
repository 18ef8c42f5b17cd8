-- standalone
SELECT user_id, CAST(timezone('UTC', min(purchase_ts)) AS DATE) AS first_purchase_date FROM purchases GROUP BY user_id
