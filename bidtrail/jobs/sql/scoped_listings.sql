-- The listings of the listed houses, in both stores and of all dates.
SELECT store, listing_id, title, string_split(url, '/')[-1] AS lot_ref, url, house_id, category_id,
       category_name, created_ts, updated_ts
FROM listings
LEFT JOIN categories USING (category_id)
WHERE house_id IN (SELECT house_id FROM houses)
