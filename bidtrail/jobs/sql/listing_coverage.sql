WITH per_lot AS (
    SELECT lot.house_id, count(listing_id) AS times_listed, count(DISTINCT category_name) AS category_names
    FROM extract_auction_lots lot
    LEFT JOIN combine_listings listing ON listing.house_id = lot.house_id AND lot_ref = lot_id::VARCHAR
    GROUP BY lot.house_id, lot_id
)
SELECT house_id, count(*) AS lots, count(*) FILTER (times_listed > 0) AS listed_lots,
       count(*) FILTER (times_listed > 1) AS relisted_lots,
       count(*) FILTER (category_names > 1) AS conflicting_lots,
       count(*) FILTER (category_names = 0) AS uncategorised_lots, listed_lots / lots AS listed_share
FROM per_lot
GROUP BY house_id
