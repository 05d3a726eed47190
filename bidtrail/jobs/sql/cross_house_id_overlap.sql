WITH spread AS (
    SELECT house_id, lot_id, user_id,
           count(DISTINCT house_id) OVER (PARTITION BY user_id) AS user_houses,
           count(DISTINCT house_id) OVER (PARTITION BY lot_id) AS lot_houses,
           count(DISTINCT house_id) OVER (PARTITION BY lot_id, user_id) AS pair_houses
    FROM entered_bids
    WHERE lot_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT house_id,
       count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (user_houses > 1) AS shared_users,
       count(DISTINCT lot_id) AS lots, count(DISTINCT lot_id) FILTER (lot_houses > 1) AS shared_lots,
       count(DISTINCT (lot_id, user_id)) AS pairs,
       count(DISTINCT (lot_id, user_id)) FILTER (pair_houses > 1) AS shared_pairs
FROM spread
GROUP BY ALL
