-- standalone
WITH sales AS (
    SELECT purchase_id, any_value(user_id) AS user_id, any_value(purchase_ts) AS purchase_ts, coalesce(any_value(net), 0) AS net
    FROM purchases GROUP BY purchase_id
),
touches AS (
    SELECT DISTINCT user_id, install_ts, campaign_name, attribution = 'Install' AS install
    FROM installs WHERE app_id = 'com.example.tidewalk' AND install_ts IS NOT NULL AND length(user_id) > 2
),
firsts AS (
    SELECT DISTINCT purchase_id, net, campaign_name
    FROM sales s LEFT JOIN (SELECT * FROM touches WHERE install QUALIFY install_ts = min(install_ts) OVER (PARTITION BY user_id)) t USING (user_id)
),
lasts AS (
    SELECT DISTINCT purchase_id, net, campaign_name
    FROM (SELECT s.*, campaign_name, install_ts FROM sales s LEFT JOIN touches t ON s.user_id = t.user_id AND install_ts <= purchase_ts
          QUALIFY install_ts IS NOT DISTINCT FROM max(install_ts) OVER (PARTITION BY purchase_id))
)
SELECT campaign_name, sum(first_net)::DECIMAL(28, 2) AS first_touch_net, sum(last_net)::DECIMAL(28, 2) AS last_touch_net
FROM (SELECT campaign_name, net AS first_net, 0 AS last_net FROM firsts UNION ALL SELECT campaign_name, 0, net FROM lasts)
GROUP BY campaign_name
