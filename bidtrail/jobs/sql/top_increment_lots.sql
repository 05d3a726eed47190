SELECT house_id, (row_number() OVER (house ORDER BY price_increment DESC, lot_id))::INTEGER AS lot_rank,
       lot_id, sale_month, hammer_price, price_increment, price_increment_eur, is_focus_win,
       price_increment::DOUBLE / (sum(price_increment) OVER house)::DOUBLE AS house_share
FROM reported_increments
WHERE price_increment > 0
WINDOW house AS (PARTITION BY house_id)
QUALIFY lot_rank <= 10
