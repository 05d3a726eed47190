SELECT price_tier,
       CASE WHEN is_focus_win THEN 'focus_won' WHEN has_focus THEN 'focus_lost' ELSE 'no_focus' END AS participation,
       count(*) AS lots, count(*) FILTER (rise > 1) AS lots_above_initial, avg(rise) AS mean_ratio,
       list_sort(list(rise))[(count(*) + 1) // 2] AS median_ratio
FROM (SELECT *, hammer_price::DOUBLE / initial_price::DOUBLE AS rise FROM reported_increments WHERE initial_price > 0)
GROUP BY ALL
