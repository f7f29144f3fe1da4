-- First probe of each (sensor, device) pair.
WITH probes AS (
    SELECT sensor_id, ts, device_id
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
)
SELECT sensor_id, device_id, min(ts) AS first_ts, CAST(timezone('UTC', min(ts)) AS DATE) AS first_date
FROM probes GROUP BY ALL
