, users AS (
    SELECT DISTINCT p.country_name, p.platform, p.user_id, p.join_date, f.first_purchase_date,
           (SELECT min(guild_join_date) FROM guild_joins g WHERE g.user_id = p.user_id) AS guild_date
    FROM profiles p LEFT JOIN first_purchase f ON f.user_id = p.user_id
),
counts AS (
    SELECT country_name, platform, CAST(a.range AS INTEGER) AS age, count(*) AS users,
           count(*) FILTER (WHERE first_purchase_date <= join_date + CAST(a.range AS INTEGER)) AS payers,
           count(*) FILTER (WHERE guild_date <= join_date + CAST(a.range AS INTEGER)) AS guild_members
    FROM users CROSS JOIN range(0, 91) a CROSS JOIN tmax
    WHERE join_date + CAST(a.range AS INTEGER) <= max_date
    GROUP BY ALL
)
SELECT *, payers / users AS payer_share, guild_members / users AS guild_share FROM counts
