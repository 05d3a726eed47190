SELECT house_id, click_month, clicks FROM stream_monthly_clicks
