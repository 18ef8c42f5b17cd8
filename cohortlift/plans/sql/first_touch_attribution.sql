SELECT user_id, install_ts, channel, campaign_name_id, campaign_group_id, campaign_name, source_app, creative, os FROM first_touch
