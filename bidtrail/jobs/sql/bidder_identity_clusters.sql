WITH RECURSIVE reach (user_id, origin) AS (
    SELECT user_id, user_id FROM user_links GROUP BY ALL HAVING user_id = min(linked_id)
    UNION
    SELECT linked_id, origin FROM reach JOIN user_links USING (user_id) WHERE origin < linked_id
)
SELECT user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY user_id
