-- standalone
SELECT campaign_source,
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
    END AS channel
FROM (SELECT DISTINCT campaign_source, lower(campaign_source) AS source FROM installs) s
