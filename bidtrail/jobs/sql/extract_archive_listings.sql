SELECT * EXCLUDE (store)
FROM scoped_listings
WHERE store = 'archive' AND created_ts >= '2024-11-01' AND created_ts < '2025-05-31'
