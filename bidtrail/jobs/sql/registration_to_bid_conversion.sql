WITH registrants AS (
    SELECT DISTINCT ON (house_id, session_id) *
    FROM extract_registrations
    WHERE session_id IS NOT NULL
    ORDER BY event_ts, traffic_source NULLS FIRST
), waits AS (
    SELECT house_id, coalesce(traffic_source, 'uncertain') AS user_source,
           (SELECT min(epoch_us(bid.event_ts) - epoch_us(joined.event_ts)) // 1000000
            FROM extract_tracked_bids bid
            WHERE bid.house_id = joined.house_id AND bid.session_id = joined.session_id
              AND bid.event_ts >= joined.event_ts) AS wait
    FROM registrants joined
)
SELECT house_id, user_source, count(*) AS registrants, count(wait) AS converted,
       count(wait) / count(*) AS conversion_rate,
       list_sort(list(wait), 'ASC', 'NULLS LAST')[(count(wait) + 1) // 2] AS median_wait_seconds
FROM waits
GROUP BY ALL
