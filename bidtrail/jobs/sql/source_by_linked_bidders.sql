WITH RECURSIVE nearest (user_id, donor_user_id, hops) USING KEY (user_id) AS (
    SELECT user_id, user_id, 0 FROM infer_user_source
    UNION ALL
    SELECT linked_id, min(donor_user_id), min(hops) + 1
    FROM nearest
    JOIN user_links USING (user_id)
    WHERE linked_id NOT IN (SELECT user_id FROM recurring.nearest)
    GROUP BY linked_id
)
SELECT bidder.user_id, donor_user_id, hops, donor.inferred_source AS linked_source
FROM (SELECT DISTINCT user_id FROM user_links) bidder
LEFT JOIN nearest USING (user_id)
LEFT JOIN infer_user_source donor ON donor.user_id = donor_user_id
