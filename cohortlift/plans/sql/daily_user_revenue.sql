-- standalone
SELECT user_id, CAST(timezone('UTC', purchase_ts) AS DATE) AS purchase_date, sum(gross) AS gross, sum(net) AS net, count(*) AS n_rows FROM purchases GROUP BY ALL
