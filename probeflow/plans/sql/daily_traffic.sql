-- Probes and distinct devices per sensor and UTC date.
WITH probes AS (
    SELECT sensor_id, ts, device_id
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
),
visits AS (
    SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS visit_date, device_id,
           CAST(count(*) AS BIGINT) AS probe_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM probes
    GROUP BY ALL
)
SELECT sensor_id, visit_date, CAST(sum(probe_count) AS BIGINT) AS probe_count,
       CAST(count(*) AS BIGINT) AS unique_devices
FROM visits
GROUP BY ALL
