SELECT house_id, max(nullif(house_name, '')) AS house_name, bool_or(is_client) AS is_client
FROM houses
WHERE house_id IS NOT NULL
GROUP BY ALL
