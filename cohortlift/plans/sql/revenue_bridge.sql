, once AS (
    SELECT purchase_id, user_id, CAST(timezone('UTC', purchase_ts) AS DATE) AS day, gross, coalesce(net, 0) AS net, count(*) AS n
    FROM purchases GROUP BY ALL
),
judged AS (
    SELECT o.*,
        (SELECT count(*) FROM profiles p WHERE p.user_id = o.user_id)
            * greatest(1, (SELECT count(*) FROM guild_joins g WHERE g.user_id = o.user_id)) AS times,
        CASE WHEN f.join_date < params.window_start THEN 'older_user'
             WHEN o.user_id NOT IN (SELECT user_id FROM profiles) THEN 'no_profile'
             WHEN NOT EXISTS (SELECT 1 FROM user_days u WHERE u.user_id = o.user_id AND u.activity_date = o.day) THEN 'inactive_day'
             WHEN o.day - f.join_date > 90 THEN 'late_age' ELSE 'kept' END AS step
    FROM once o LEFT JOIN first_join f ON f.user_id = o.user_id CROSS JOIN params
),
parts AS (
    SELECT 1 AS position, 'booked' AS step, gross, net FROM judged
    UNION ALL
    SELECT list_position(['older_user', 'no_profile', 'inactive_day', 'late_age'], step) + 1, step, -gross, -net FROM judged WHERE step <> 'kept'
    UNION ALL
    SELECT 6, 'copies', gross * (n - 1), net * (n - 1) FROM judged WHERE step = 'kept'
    UNION ALL
    SELECT 7, 'repeated_facts', gross * n * (times - 1), net * n * (times - 1) FROM judged WHERE step = 'kept'
    UNION ALL
    SELECT 8, 'modelled', gross, net FROM facts
    UNION ALL
    SELECT unnest(range(1, 9)), unnest(['booked', 'older_user', 'no_profile', 'inactive_day', 'late_age', 'copies', 'repeated_facts', 'modelled']), 0, 0
)
SELECT position, step, sum(coalesce(gross, 0)) AS gross, sum(coalesce(net, 0)) AS net FROM parts GROUP BY ALL
