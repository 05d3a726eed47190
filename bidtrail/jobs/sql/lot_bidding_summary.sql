WITH ordered AS (
    SELECT *, row_number() OVER lot AS place,
           max(amount) OVER (lot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS standing
    FROM entered_bids
    WHERE lot_id IS NOT NULL AND amount IS NOT NULL AND bid_ts IS NOT NULL
    WINDOW lot AS (PARTITION BY house_id, lot_id ORDER BY bid_ts, entered_bid_id)
), raised AS (
    SELECT *, lag(user_id) OVER (PARTITION BY house_id, lot_id ORDER BY place) AS outbid
    FROM ordered
    WHERE place = 1 OR amount > standing
), leads AS (
    SELECT house_id, lot_id, count(*) AS raises,
           count(*) FILTER (place > 1 AND user_id IS DISTINCT FROM outbid) AS lead_changes,
           max(amount) AS top_amount, last(user_id ORDER BY place) AS top_user_id
    FROM raised
    GROUP BY ALL
)
SELECT house_id, lot_id, count(*) AS bids, arg_min(amount, place) AS first_amount, raises, lead_changes,
       top_amount, top_user_id, max(amount) FILTER (user_id IS DISTINCT FROM top_user_id) AS runner_up_amount
FROM ordered
JOIN leads USING (house_id, lot_id)
GROUP BY ALL
