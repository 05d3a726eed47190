WITH priced AS (
    SELECT house_id, lot_id, house_name, coalesce(max(hammer_price_eur), max(amount))::DECIMAL(24, 4) AS price
    FROM attributed_bids
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY price NULLS LAST) AS place, count(price) OVER () AS n FROM priced
), bounded AS (
    SELECT *,
           max(price) FILTER (place = (5 * n + 9) // 10) OVER () AS p50,
           max(price) FILTER (place = (8 * n + 9) // 10) OVER () AS p80,
           [floor(min(price) OVER ()), floor(p50), floor(p80), ceil(max(price) OVER ())] AS edges,
           CASE WHEN price < p50 THEN 1 WHEN price < p80 THEN 2 ELSE 3 END AS tier_order
    FROM ranked
)
SELECT house_id, lot_id, house_name, ['Low', 'Mid', 'High'][tier_order] AS price_tier, tier_order,
       edges[tier_order] || ' - ' || edges[tier_order + 1] AS tier_range,
       price AS max_bid_price, p50 AS p50_threshold, p80 AS p80_threshold,
       ['Bottom 50%', '50% – 80%', 'Top 20%'][tier_order] AS percentile_range
FROM bounded
