WITH months AS (
    FROM monthly_fee LEFT JOIN monthly_focus_metrics USING (house_id, report_month)
    UNION ALL BY NAME
    FROM fee_calendar_gaps
)
SELECT months.* EXCLUDE (price_increment_eur, focus_hammer_eur, clicks, registrations, bidders, winners),
       coalesce(COLUMNS('^(price_increment_eur|focus_hammer_eur|clicks|registrations|bidders|winners)$'), 0),
       value_tier
FROM months
JOIN house_value_tier USING (house_id)
