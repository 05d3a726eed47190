WITH bidding AS (
    SELECT house_id, count(*) AS bid_rows FROM attributed_bids GROUP BY ALL
), winning AS (
    SELECT house_id, count(*) AS lots, sum(hammer_price_eur) AS euros
    FROM winning_bids WHERE winning_sign = 'win' GROUP BY ALL
), raising AS (
    SELECT house_id, sum(price_increment_eur) AS raised FROM lot_focus_increment GROUP BY ALL
)
SELECT house_id, bid_rows, coalesce(lots, 0) AS won_lots, coalesce(euros, 0) AS won_value_eur,
       coalesce(raised, 0) AS price_increment_eur
FROM bidding
LEFT JOIN winning USING (house_id)
LEFT JOIN raising USING (house_id)
