-- Stored pairs whose probes precede their stored first sighting.
WITH probes AS (
    SELECT sensor_id, ts, device_id
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
),
stored AS (
    SELECT sensor_id, device_id, min(first_seen) AS stored_first_seen FROM device_history
    WHERE sensor_id IS NOT NULL AND device_id IS NOT NULL AND first_seen IS NOT NULL GROUP BY ALL
),
seen AS (SELECT sensor_id, device_id, min(ts) AS corrected_first_seen FROM probes GROUP BY ALL)
SELECT s.sensor_id, s.device_id, s.stored_first_seen, p.corrected_first_seen
FROM stored s JOIN seen p ON p.sensor_id = s.sensor_id AND p.device_id = s.device_id
WHERE p.corrected_first_seen < s.stored_first_seen
