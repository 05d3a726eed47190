-- Both tracker logs, each row with its house; null if it belongs to no listed house.
WITH logs AS (
    SELECT 'events' AS log_name, * FROM tracking_events
    UNION ALL BY NAME
    SELECT 'clicks' AS log_name, * FROM tracking_clicks
)
SELECT logs.*, house_id
FROM logs
LEFT JOIN load_houses ON house_id::VARCHAR = CASE
    WHEN program_id = 'quillhall' THEN '101'
    WHEN program_id = 'brennmart' THEN '102'
    WHEN program_id = '77' THEN '112'
    WHEN program_id = 'platform' AND url ^@ 'https://www.h105.example' THEN '105'
    WHEN program_id = 'platform' AND url ^@ 'https://www.h108.example' THEN '108'
    ELSE program_id END
