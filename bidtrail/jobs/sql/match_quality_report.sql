SELECT house_id, match_type, count(*) AS bids, count(*) / sum(count(*)) OVER (PARTITION BY house_id) AS bid_share,
       count(*) - count(traffic_source) AS bids_without_source, count(*) - count(user_id) AS bids_without_user,
       list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS median_gap_seconds,
       max(gap_seconds) AS max_gap_seconds
FROM match_tracked_bids
GROUP BY house_id, match_type
