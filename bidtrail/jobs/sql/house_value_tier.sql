SELECT house_id, coalesce(sum(price_increment_eur), 0) AS year_increment_eur,
       CASE WHEN year_increment_eur >= 100000 THEN 'High' WHEN year_increment_eur < 10000 THEN 'Low' ELSE 'Mid' END
           AS value_tier
FROM (SELECT house_id FROM monthly_fee UNION SELECT house_id FROM fee_calendar_gaps)
LEFT JOIN reported_increments USING (house_id)
GROUP BY house_id
