WITH signups AS (
    SELECT house_id, coalesce(traffic_source, 'uncertain') AS user_source, count(session_id) AS registered
    FROM extract_registrations
    WHERE month(event_ts) NOT IN (6, 7)
    GROUP BY ALL
), joined AS (
    SELECT house_id, user_source,
           (SELECT sum(clicks)::BIGINT FROM monthly_clicks
            WHERE monthly_clicks.house_id = bidding.house_id AND click_month NOT IN ('2025-06', '2025-07')) AS clicks,
           registered, bidding.* EXCLUDE (house_id, user_source), winning.* EXCLUDE (house_id, user_source)
    FROM funnel_bidder_metrics bidding
    FULL JOIN signups USING (house_id, user_source)
    LEFT JOIN funnel_winner_metrics winning USING (house_id, user_source)
)
SELECT house_id, user_source,
       coalesce(COLUMNS('^(clicks|registered|.*bid.*|winners|won_.*)$'), 0),
       avg_won_lots_per_user,
       coalesce(COLUMNS('premium|commission|increment'), 0)
FROM joined
