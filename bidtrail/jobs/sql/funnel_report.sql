WITH compared AS (
    SELECT line.*, total.metric_value AS total_value,
           -- In whole ten-thousandths, so that shares round exactly.
           round(line.metric_value * 10000)::HUGEINT AS part,
           nullif(round(total.metric_value * 10000)::HUGEINT, 0) AS whole,
           nullif(round(clicked.metric_value * 10000)::HUGEINT, 0) AS clicks
    FROM funnel_long line
    LEFT JOIN funnel_long total ON total.house_key = line.house_key AND total.metric = line.metric
        AND total.user_source = if(line.metric = 'clicks', 'focus', 'Total')
    LEFT JOIN funnel_long clicked ON clicked.house_key = line.house_key AND clicked.metric = 'clicks'
        AND clicked.user_source = 'focus'
)
SELECT house_key, coalesce(house_name, 'Total') AS house_name, metric, user_source,
       list_position([
           'clicks', 'registered', 'bidders', 'winners', 'bids', 'won_lots', 'won_value', 'avg_bids_per_user',
           'avg_won_lots_per_user', 'lots_with_bids', 'underbidders', 'multi_lot_bidders', 'buyers_premium',
           'commission', 'total_commission', 'price_increment', 'won_value_eur', 'total_commission_eur',
           'price_increment_eur'
       ], metric) AS metric_order,
       metric_value, total_value,
       CASE WHEN user_source = 'focus'
             AND metric IN ('registered', 'bidders', 'bids', 'winners', 'won_lots', 'won_value')
            THEN sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))) / 10000
       END AS share_of_total,
       CASE WHEN user_source = 'focus' AND metric IN ('registered', 'bidders', 'winners')
            THEN ((20000 * part + clicks) // (2 * clicks)) / 10000
       END AS share_of_clicks
FROM compared
LEFT JOIN load_houses ON house_id::VARCHAR = house_key
