-- The wins of the months that the reports cover.
SELECT *, coalesce(bidder_source, 'uncertain') AS user_source
FROM winning_bids
WHERE winning_sign = 'win' AND sale_month NOT IN ('2025-06', '2025-07')
