WITH cheapest AS (
    SELECT DISTINCT ON (house_id, lot_id, user_id) *
    FROM mark_wins
    WHERE winning_sign = 'win'
    ORDER BY amount NULLS FIRST, event_ts NULLS FIRST, currency NULLS FIRST, category_name NULLS FIRST,
             session_id NULLS FIRST, traffic_source NULLS FIRST, url NULLS FIRST
), earliest AS (
    SELECT DISTINCT ON (house_id, lot_id) *
    FROM cheapest
    ORDER BY event_ts NULLS FIRST, user_id::VARCHAR NULLS FIRST
)
SELECT * EXCLUDE (win_rule) REPLACE (hammer_price AS amount) FROM earliest
UNION ALL
SELECT * EXCLUDE (win_rule)
FROM mark_wins
WHERE winning_sign = 'not_win' AND NOT (user_id IS NULL AND (amount IS NULL OR amount > hammer_price))
