SELECT coalesce(lot.calculation_method, 'Total') AS calculation_method,
       coalesce(lot.price_tier, 'Total') AS price_tier,
       count(*) AS lots, count(price_increment) AS measured_lots,
       count(*) FILTER (price_increment < 0) AS negative_lots, count(DISTINCT house_id) AS houses_involved,
       coalesce(sum(price_increment_eur), 0) AS price_increment_eur
FROM reported_increments lot
GROUP BY CUBE (lot.calculation_method, lot.price_tier)
HAVING count(*) > 0
