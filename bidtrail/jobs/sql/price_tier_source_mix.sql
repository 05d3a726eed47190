WITH beside_tier AS (
    SELECT *, count(*) OVER tier AS tier_bids, count(DISTINCT (house_id, lot_id)) OVER tier AS tier_lots
    FROM bids_with_price_tier
    WHERE sale_month NOT IN ('2025-06', '2025-07')
    WINDOW tier AS (PARTITION BY price_tier)
)
SELECT price_tier, coalesce(bidder_source, 'uncertain') AS user_source, count(*) AS bids,
       count(DISTINCT user_id) AS bidders, count(DISTINCT (house_id, lot_id)) AS lots,
       bids / max(tier_bids) AS bid_share, lots / max(tier_lots) AS lot_share
FROM beside_tier
GROUP BY price_tier, user_source
