WITH facts AS (
    SELECT house_id, click_month AS report_month, clicks FROM monthly_clicks
    UNION ALL BY NAME
    SELECT house_id, strftime(event_ts, '%Y-%m') AS report_month, session_id
    FROM extract_registrations WHERE traffic_source = 'focus'
    UNION ALL BY NAME
    SELECT house_id, sale_month AS report_month, if(bidder_source = 'focus', user_id, NULL) AS bidder
    FROM attributed_bids
    UNION ALL BY NAME
    SELECT house_id, sale_month AS report_month, user_id AS winner, hammer_price_eur
    FROM winning_bids WHERE winning_sign = 'win' AND bidder_source = 'focus'
    UNION ALL BY NAME
    SELECT house_id, sale_month AS report_month, price_increment_eur FROM lot_focus_increment
)
SELECT house_id, report_month, coalesce(sum(price_increment_eur), 0) AS price_increment_eur,
       coalesce(sum(hammer_price_eur), 0) AS focus_hammer_eur, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       count(session_id) AS registrations, count(DISTINCT bidder) AS bidders, count(DISTINCT winner) AS winners
FROM facts
GROUP BY ALL
