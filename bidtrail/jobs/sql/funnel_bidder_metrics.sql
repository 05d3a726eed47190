WITH marked AS (
    SELECT *,
           count(DISTINCT lot_id) OVER (PARTITION BY house_id) AS lots_with_bids,
           count(DISTINCT lot_id) OVER (PARTITION BY house_id, user_source, user_id) AS user_lots,
           EXISTS (FROM reported_wins won WHERE won.house_id = bid.house_id AND won.user_id = bid.user_id) AS has_won
    FROM reported_bids bid
)
SELECT house_id, user_source, lots_with_bids, count(DISTINCT user_id) AS bidders, count(*) AS bids,
       count(DISTINCT user_id) FILTER (NOT has_won) AS underbidders,
       if(bidders = 0, 0, (200 * bids + bidders) // (2 * bidders)) / 100 AS avg_bids_per_user,
       count(DISTINCT user_id) FILTER (user_lots > 1) AS multi_lot_bidders
FROM marked
GROUP BY house_id, user_source, lots_with_bids
