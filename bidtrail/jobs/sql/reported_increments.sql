-- The price increments of the months that the reports cover.
FROM lot_focus_increment WHERE sale_month NOT IN ('2025-06', '2025-07')
