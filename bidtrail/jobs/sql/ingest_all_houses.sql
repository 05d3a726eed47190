SELECT house_id,
       (SELECT count(*) FROM extract_auction_lots lot WHERE lot.house_id = house.house_id) AS lot_rows,
       (SELECT count(hammer_price) FROM extract_auction_lots lot WHERE lot.house_id = house.house_id) AS sold_lots,
       (SELECT count(*) FROM extract_entered_bids bid WHERE bid.house_id = house.house_id) AS bid_rows
FROM load_houses house
