SELECT house_id, auction_id, sale.start_ts, sale.end_ts, strftime(sale.end_ts, '%Y-%m') AS sale_month,
       lot_id, category_name AS lot_category, lot.end_ts AS lot_end_ts, won.amount AS hammer_price,
       coalesce(
           (SELECT min(high_bid) FROM bid_audit log WHERE log.house_id = won.house_id AND log.lot_id = won.lot_id),
           won.amount
       ) AS initial_price,
       bid_id AS winning_bid_id, winner_id,
       (won.amount::DECIMAL(24, 2) * premium_pct * 0.01)::DECIMAL(20, 6) AS buyers_premium, commission
FROM inventory lot
JOIN auctions sale USING (house_id, auction_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN lot_wins won USING (house_id, lot_id)
WHERE year(sale.end_ts) = 2025
