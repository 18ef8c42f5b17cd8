, spent AS (
    SELECT DISTINCT spend_date, campaign_name, platform, spend,
           CASE ad_network WHEN 'apple_search' THEN 'ios search ads' WHEN 'applifier' THEN 'unity ads'
                WHEN 'supersonic' THEN 'ironsource' ELSE ad_network END AS network
    FROM ad_spend, params
    WHERE ad_spend.app_id = params.app_id AND spend_date >= window_start AND campaign_name IS NOT NULL
),
cost AS (
    SELECT campaign_name, sum(spend) AS spend,
           sum(spend) FILTER (WHERE spend_date <= max_date - 7) AS s7,
           sum(spend) FILTER (WHERE spend_date <= max_date - 30) AS s30,
           sum(spend) FILTER (WHERE spend_date <= max_date - 90) AS s90
    FROM spent CROSS JOIN tmax GROUP BY campaign_name
),
players AS (
    SELECT DISTINCT campaign_name, user_id, join_date FROM profiles WHERE campaign_name IS NOT NULL
),
bought AS (
    SELECT DISTINCT purchase_id, user_id, CAST(timezone('UTC', purchase_ts) AS DATE) AS bought_on, net FROM purchases
),
brought AS (
    SELECT campaign_name,
           sum(net) FILTER (WHERE join_date <= max_date - 7 AND bought_on <= join_date + 7) AS r7,
           sum(net) FILTER (WHERE join_date <= max_date - 30 AND bought_on <= join_date + 30) AS r30,
           sum(net) FILTER (WHERE join_date <= max_date - 90 AND bought_on <= join_date + 90) AS r90
    FROM players JOIN bought USING (user_id) CROSS JOIN tmax GROUP BY campaign_name
),
installed AS (
    SELECT campaign_name, count(DISTINCT user_id) AS installs FROM players GROUP BY campaign_name
)
SELECT campaign_name, coalesce(spend, 0) AS spend, coalesce(installs, 0) AS installs,
       coalesce(spend, 0)::DOUBLE / nullif(installs, 0) AS cpi,
       coalesce(r7, 0) AS d7_revenue, coalesce(r30, 0) AS d30_revenue, coalesce(r90, 0) AS d90_revenue,
       coalesce(r7, 0)::DOUBLE / nullif(s7, 0) AS d7_roas, coalesce(r30, 0)::DOUBLE / nullif(s30, 0) AS d30_roas,
       coalesce(r90, 0)::DOUBLE / nullif(s90, 0) AS d90_roas
FROM cost FULL JOIN installed USING (campaign_name) LEFT JOIN brought USING (campaign_name)
