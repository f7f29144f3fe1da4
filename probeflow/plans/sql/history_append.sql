-- Probe pairs the history lacks, with their first probe time.
WITH probes AS (
    SELECT sensor_id, ts, device_id
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
)
SELECT p.sensor_id, p.device_id, min(p.ts) AS first_seen
FROM probes p
WHERE NOT EXISTS (SELECT 1 FROM device_history h WHERE h.sensor_id = p.sensor_id AND h.device_id = p.device_id)
GROUP BY ALL
