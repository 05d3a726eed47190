WITH visits AS (
    SELECT user_id, session_id
    FROM match_tracked_bids
    WHERE match_type = 'strict' AND user_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY user_id, session_id
    QUALIFY count(*) OVER (PARTITION BY session_id) <= 5
), touches AS (
    SELECT DISTINCT user_id, session_id, event_ts, traffic_source
    FROM tracking_events JOIN visits USING (session_id)
    WHERE traffic_source IS NOT NULL
), shares AS (
    SELECT house_id, hammer_price_eur, coalesce(touch.traffic_source, 'uncertain') AS user_source,
           row_number() OVER (PARTITION BY house_id, lot_id ORDER BY touch.event_ts, touch.traffic_source) AS place,
           count(*) OVER (PARTITION BY house_id, lot_id) AS places
    FROM winning_bids win
    LEFT JOIN touches touch
        ON touch.user_id = win.user_id AND touch.event_ts BETWEEN end_ts - INTERVAL 30 DAY AND end_ts
    WHERE winning_sign = 'win' AND sale_month NOT IN ('2025-06', '2025-07')
), credits AS (
    SELECT *, 'first' AS credit_model, 1.0::DOUBLE AS credit FROM shares WHERE place = 1
    UNION ALL
    SELECT *, 'last', 1 FROM shares WHERE place = places
    UNION ALL
    SELECT *, 'linear', 1 / places FROM shares
)
SELECT house_id, credit_model, user_source, sum(credit) AS won_lots,
       sum(credit * coalesce(hammer_price_eur, 0)) AS won_value_eur
FROM credits
GROUP BY house_id, credit_model, user_source
