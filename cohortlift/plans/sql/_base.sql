-- Shared definitions of the cohort model in DuckDB, written row by row from the
-- definitions (fact rows are materialised with tied touches and guild rows), as
-- an independent statement of what the Spark jobs compute.  Defaults: as-of day
-- 2024-04-30, app com.example.tidewalk, window 97 days, horizon 97, age cap 90.
WITH
params AS (
    SELECT DATE '2024-04-30' AS as_of, DATE '2024-04-30' - 97 AS window_start, 'com.example.tidewalk' AS app_id
),
lookup AS (
    SELECT upper(country_code) AS code, country_name FROM countries
),
first_join AS (
    SELECT user_id, min(join_date) AS join_date FROM activity GROUP BY user_id
),
install_triples AS (
    SELECT DISTINCT a.user_id, a.join_date, a.country_code, a.platform, l.country_name
    FROM activity a
    JOIN first_join f ON a.user_id = f.user_id AND a.join_date = f.join_date
    LEFT JOIN lookup l ON a.country_code = l.code
    WHERE a.activity_date = a.join_date
),
install_day AS (
    SELECT user_id, join_date, country_code, platform, country_name
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY country_code ASC NULLS LAST, platform ASC NULLS LAST, country_name ASC NULLS LAST
        ) AS rn
        FROM install_triples
    ) t, params
    WHERE rn = 1 AND join_date >= params.window_start
),
valid AS (
    SELECT i.* FROM installs i, params
    WHERE i.app_id = params.app_id AND i.attribution = 'Install' AND length(i.user_id) > 2
),
first_touch_rows AS (
    SELECT DISTINCT user_id, install_ts, lower(campaign_source) AS source, campaign_name_id, campaign_group_id,
           campaign_name, source_app, creative, os
    FROM (
        SELECT *, min(install_ts) OVER (PARTITION BY user_id) AS first_ts
        FROM valid WHERE install_ts IS NOT NULL
    ) v
    WHERE install_ts = first_ts
),
first_touch AS (
    SELECT user_id, install_ts,
        CASE
            WHEN source IS NULL THEN 'organic'
            WHEN contains(source, 'vungle') THEN 'vungle'
            WHEN contains(source, 'twitter') THEN 'twitter'
            WHEN contains(source, 'tapjoy') THEN 'tapjoy'
            WHEN contains(source, 'supersonic') THEN 'supersonic'
            WHEN contains(source, 'motive') THEN 'motive'
            WHEN contains(source, 'mdotm') THEN 'mdotm'
            WHEN contains(source, 'google') THEN 'google'
            WHEN contains(source, 'facebook') THEN 'facebook'
            WHEN contains(source, 'crossinstall') THEN 'crossinstall'
            WHEN contains(source, 'chartboost') THEN 'chartboost'
            WHEN contains(source, 'applovin') THEN 'applovin'
            WHEN contains(source, 'applift') THEN 'applift'
            WHEN contains(source, 'applifier') THEN 'unity ads'
            WHEN contains(source, 'appia') THEN 'appia'
            WHEN contains(source, 'adcolony') THEN 'adcolony'
            ELSE source
        END AS channel,
        campaign_name_id, campaign_group_id, campaign_name, source_app, creative, os
    FROM first_touch_rows
),
touch_profile AS (
    SELECT DISTINCT user_id, channel, campaign_name_id, campaign_group_id, campaign_name,
           source_app AS publisher, creative
    FROM first_touch
),
profiles AS (
    SELECT d.user_id, d.join_date, d.country_code, d.country_name, d.platform,
           coalesce(t.channel, 'organic') AS channel, t.campaign_name_id, t.campaign_group_id,
           t.campaign_name, t.publisher, t.creative
    FROM install_day d LEFT JOIN touch_profile t ON t.user_id = d.user_id
    WHERE d.country_name IS NOT NULL AND d.platform IS NOT NULL
),
tmax AS (
    SELECT max(activity_date) AS max_date FROM activity
),
user_days AS (
    SELECT DISTINCT user_id, activity_date FROM activity
),
day_revenue AS (
    SELECT user_id, CAST(timezone('UTC', purchase_ts) AS DATE) AS purchase_date,
           sum(gross) AS gross, sum(net) AS net, count(*) AS n_rows
    FROM purchases GROUP BY ALL
),
first_purchase AS (
    SELECT user_id, CAST(timezone('UTC', min(purchase_ts)) AS DATE) AS first_purchase_date
    FROM purchases GROUP BY user_id
),
facts AS (
    SELECT p.user_id, p.join_date, p.country_name, p.platform, p.channel, p.campaign_name, u.activity_date,
           CAST(u.activity_date - p.join_date AS INTEGER) AS age,
           CAST(fp.first_purchase_date - p.join_date AS INTEGER) AS purchase_age,
           CAST(g.guild_join_date - p.join_date AS INTEGER) AS guild_age,
           r.gross, r.net
    FROM profiles p
    JOIN user_days u ON u.user_id = p.user_id
    LEFT JOIN day_revenue r ON r.user_id = p.user_id AND r.purchase_date = u.activity_date
    LEFT JOIN first_purchase fp ON fp.user_id = p.user_id
    LEFT JOIN guild_joins g ON g.user_id = p.user_id
    CROSS JOIN tmax
    WHERE u.activity_date - p.join_date <= 90 AND p.join_date <= tmax.max_date
),
cohorts AS (
    SELECT DISTINCT country_name, platform, join_date FROM profiles
),
grid AS (
    SELECT c.country_name, c.platform, c.join_date, CAST(a.range AS INTEGER) AS age
    FROM cohorts c CROSS JOIN range(0, 98) a
),
retention AS (
    SELECT g.country_name, g.platform, g.join_date, g.age, count(DISTINCT f.user_id) AS active
    FROM grid g
    LEFT JOIN facts f ON f.country_name = g.country_name AND f.platform = g.platform
        AND f.join_date = g.join_date AND f.age = g.age
    GROUP BY ALL
),
revenue AS (
    SELECT g.country_name, g.platform, g.join_date, g.age,
        CASE WHEN tmax.max_date - g.join_date >= g.age THEN sum(CASE WHEN f.channel = 'organic' THEN f.net END) END AS org_rev,
        CASE WHEN tmax.max_date - g.join_date >= g.age THEN sum(CASE WHEN f.channel <> 'organic' THEN f.net END) END AS paid_rev
    FROM grid g CROSS JOIN tmax
    LEFT JOIN facts f ON f.country_name = g.country_name AND f.platform = g.platform
        AND f.join_date = g.join_date AND f.age <= g.age
    GROUP BY g.country_name, g.platform, g.join_date, g.age, tmax.max_date
),
dau AS (
    SELECT l.country_name, a.platform, a.activity_date, count(DISTINCT a.user_id) AS dau
    FROM activity a LEFT JOIN lookup l ON a.country_code = l.code, params
    WHERE a.activity_date >= params.window_start AND l.country_name IS NOT NULL AND a.platform IS NOT NULL
    GROUP BY ALL
),
first_cohort AS (
    SELECT country_name, platform, min(join_date) AS first_date, max(join_date) AS newest_date
    FROM cohorts GROUP BY ALL
),
booked AS (
    SELECT r.country_name, r.platform,
           r.join_date + (r.age - CASE WHEN r.join_date = fc.first_date THEN 0 ELSE 1 END) AS booked_date,
           r.active
    FROM retention r JOIN first_cohort fc ON fc.country_name = r.country_name AND fc.platform = r.platform
    WHERE r.age >= 1
),
retained AS (
    SELECT c.country_name, c.platform, c.join_date, CAST(coalesce(sum(b.active), 0) AS BIGINT) AS retained
    FROM cohorts c
    LEFT JOIN booked b ON b.country_name = c.country_name AND b.platform = c.platform AND b.booked_date = c.join_date
    GROUP BY ALL
),
org_installs AS (
    SELECT c.country_name, c.platform, c.join_date,
           count(DISTINCT CASE WHEN f.channel = 'organic' AND f.age = 0 THEN f.user_id END) AS org_installs
    FROM cohorts c
    LEFT JOIN facts f ON f.country_name = c.country_name AND f.platform = c.platform AND f.join_date = c.join_date
    GROUP BY ALL
),
rate AS (
    SELECT c.country_name, c.platform, c.join_date, o.org_installs, d.dau,
           CASE WHEN d.dau > 0 THEN CAST(o.org_installs AS DOUBLE) / d.dau END AS rate
    FROM cohorts c
    JOIN first_cohort fc ON fc.country_name = c.country_name AND fc.platform = c.platform
    JOIN org_installs o ON o.country_name = c.country_name AND o.platform = c.platform AND o.join_date = c.join_date
    LEFT JOIN dau d ON d.country_name = c.country_name AND d.platform = c.platform AND d.activity_date = c.join_date
    WHERE c.join_date < fc.newest_date
),
uplift AS (
    SELECT r.*, rt.retained, i.active AS installs,
           round_even(r.rate * rt.retained, 0) AS uplift
    FROM rate r
    JOIN retained rt ON rt.country_name = r.country_name AND rt.platform = r.platform AND rt.join_date = r.join_date
    JOIN retention i ON i.country_name = r.country_name AND i.platform = r.platform AND i.join_date = r.join_date AND i.age = 0
),
share AS (
    SELECT *, CASE WHEN org_installs > 0 THEN uplift / org_installs END AS share,
           installs + uplift AS effective
    FROM uplift
),
arpi AS (
    SELECT v.country_name, v.platform, v.join_date, v.age,
           CAST(v.org_rev AS DOUBLE) * s.share AS attributed,
           CAST(v.org_rev AS DOUBLE) * s.share + CAST(v.paid_rev AS DOUBLE) AS blended,
           (CAST(v.org_rev AS DOUBLE) * s.share + CAST(v.paid_rev AS DOUBLE)) / (s.installs + s.uplift + 0.01) AS arpi
    FROM revenue v
    JOIN share s ON s.country_name = v.country_name AND s.platform = v.platform AND s.join_date = v.join_date
),
mean_curve AS (
    SELECT country_name, platform, age, avg(arpi) AS mean_arpi, count(arpi) AS n_cohorts
    FROM arpi WHERE age BETWEEN 1 AND 97 AND arpi IS NOT NULL
    GROUP BY ALL
)
