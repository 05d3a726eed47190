SELECT * EXCLUDE (store)
FROM scoped_listings
WHERE store = 'live' AND created_ts >= '2025-06-01' AND created_ts < '2025-12-31'
