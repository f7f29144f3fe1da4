-- Distinct stored pairs with their earliest first sighting.
SELECT sensor_id, device_id, min(first_seen) AS first_seen
FROM device_history
WHERE sensor_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY ALL
