-- The attributed bids of the months that the reports cover.
SELECT *, coalesce(bidder_source, 'uncertain') AS user_source
FROM attributed_bids
WHERE sale_month NOT IN ('2025-06', '2025-07')
