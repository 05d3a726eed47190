WITH sums AS (
    SELECT house_id::VARCHAR AS house_key, 'Total' AS user_source,
           max(clicks) AS clicks, max(lots_with_bids) AS lots_with_bids,
           sum(COLUMNS(* EXCLUDE (house_id, user_source, clicks, lots_with_bids)))
    FROM funnel_by_source GROUP BY house_id
    UNION ALL BY NAME
    SELECT 'Total' AS house_key, user_source, sum(COLUMNS(* EXCLUDE (house_id, user_source)))
    FROM funnel_by_source GROUP BY user_source
    UNION ALL BY NAME
    SELECT 'Total' AS house_key, 'Total' AS user_source, sum(COLUMNS(* EXCLUDE (house_id, user_source)))
    FROM funnel_by_source
)
SELECT house_id::VARCHAR AS house_key, * EXCLUDE (house_id) FROM funnel_by_source
UNION ALL BY NAME
SELECT house_key, user_source,
       COLUMNS('^(clicks|registered|lots_with_bids|.*bidders|bids|winners|won_lots)$')::BIGINT,
       COLUMNS('value|premium|commission|increment'),
       ((200 * bids + bidders) // nullif(2 * bidders, 0)) / 100 AS avg_bids_per_user,
       ((200 * won_lots + winners) // nullif(2 * winners, 0)) / 100 AS avg_won_lots_per_user
FROM sums
