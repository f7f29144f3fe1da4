-- The history after a run: stored pairs kept, new pairs added, first sightings moved earlier.
WITH probes AS (
    SELECT sensor_id, ts, device_id
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
),
known AS (
    SELECT sensor_id, device_id, min(first_seen) AS first_seen, bool_or(first_seen IS NULL) AS unknown_time
    FROM device_history
    WHERE sensor_id IS NOT NULL AND device_id IS NOT NULL
    GROUP BY ALL
),
seen AS (SELECT sensor_id, device_id, min(ts) AS first_probe_ts FROM probes GROUP BY ALL)
SELECT coalesce(k.sensor_id, s.sensor_id) AS sensor_id, coalesce(k.device_id, s.device_id) AS device_id,
       CASE WHEN coalesce(k.unknown_time, false) THEN NULL
            WHEN k.first_seen IS NULL THEN s.first_probe_ts
            WHEN s.first_probe_ts IS NULL THEN k.first_seen
            WHEN s.first_probe_ts < k.first_seen THEN s.first_probe_ts
            ELSE k.first_seen END AS first_seen
FROM known k FULL OUTER JOIN seen s ON k.sensor_id = s.sensor_id AND k.device_id = s.device_id
