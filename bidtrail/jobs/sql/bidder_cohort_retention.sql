WITH deeds AS (
    SELECT user_id, strftime(end_ts, '%Y-%m') AS month, 0 AS won, NULL AS euros FROM extract_entered_bids
    UNION ALL
    SELECT user_id, strftime(end_ts, '%Y-%m'), 1, hammer_price_eur FROM winning_bids WHERE winning_sign = 'win'
), members AS (
    SELECT user_id, min(month) AS cohort_month, coalesce(any_value(inferred_source), 'uncertain') AS user_source
    FROM deeds LEFT JOIN infer_user_source USING (user_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), member_months AS (
    SELECT *, printf('2025-%02d', unnest(range(cohort_month[6:]::INT, 13))) AS month FROM members
), sums AS (
    SELECT cohort_month, user_source, month AS report_month,
           count(DISTINCT user_id) AS cohort_users,
           count(DISTINCT user_id) FILTER (won IS NOT NULL) AS active_users,
           active_users / cohort_users AS retention,
           count(*) FILTER (won = 1) AS won_lots,
           coalesce(sum(euros), 0)::DECIMAL(38, 4) AS won_value_eur
    FROM member_months LEFT JOIN deeds USING (user_id, month)
    GROUP BY cohort_month, user_source, month
)
SELECT *,
       (sum(won_value_eur) OVER (PARTITION BY cohort_month, user_source ORDER BY report_month))::DOUBLE / cohort_users
           AS value_per_user_eur
FROM sums
