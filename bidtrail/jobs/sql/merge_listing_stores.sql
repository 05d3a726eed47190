SELECT DISTINCT ON (listing_id) *,
       CASE WHEN store = 'archive' THEN 'kept'
            WHEN bool_or(store = 'archive') OVER (PARTITION BY listing_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM listings
ORDER BY updated_ts DESC NULLS LAST, store DESC, created_ts DESC NULLS LAST, title DESC NULLS LAST,
         url DESC NULLS LAST, category_id DESC NULLS LAST, house_id DESC NULLS LAST
