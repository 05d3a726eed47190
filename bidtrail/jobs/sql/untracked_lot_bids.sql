-- Rows without a url, with all their lot's columns, remade from the recorded sale.
SELECT sale.* REPLACE (hammer_price AS amount, coalesce(used.currency, 'SEK') AS currency, true AS is_client),
       winning_bid_id AS entered_bid_id, winner_id AS user_id, 'winning' AS match_type
FROM lots_with_tracked_bids sale
LEFT JOIN (SELECT DISTINCT house_id, currency FROM clean_tracked_bids WHERE currency IS NOT NULL) used
    USING (house_id)
WHERE url IS NULL
