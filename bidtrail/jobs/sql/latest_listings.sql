SELECT DISTINCT ON (house_id, lot_ref) *, count(*) OVER (PARTITION BY house_id, lot_ref) AS versions
FROM combine_listings
WHERE lot_ref <> ''
ORDER BY updated_ts DESC NULLS LAST, listing_id DESC, created_ts DESC NULLS LAST, title DESC NULLS LAST,
         url DESC NULLS LAST, category_id DESC NULLS LAST
