SELECT house_key, user_source, metric,
       if(metric = 'clicks' AND user_source NOT IN ('focus', 'Total'), NULL, measured) AS metric_value
FROM (SELECT house_key, user_source, COLUMNS(* EXCLUDE (house_key, user_source))::DOUBLE FROM funnel_stats)
UNPIVOT INCLUDE NULLS (measured FOR metric IN (COLUMNS(* EXCLUDE (house_key, user_source))))
