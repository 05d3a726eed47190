-- Ordered pairs of users who bid from the same private browser. Every user is also paired with themselves.
WITH visits AS (
    SELECT DISTINCT user_id, session_id FROM match_tracked_bids WHERE match_type = 'strict' AND user_id IS NOT NULL
), private_visits AS (
    FROM visits QUALIFY count(*) OVER (PARTITION BY session_id) <= 5
)
SELECT one.user_id, another.user_id AS linked_id
FROM private_visits one
JOIN private_visits another USING (session_id)
UNION
SELECT user_id, user_id FROM visits
