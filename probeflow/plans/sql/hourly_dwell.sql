-- Footfall and in-store visits per sensor, date and hour.
WITH probes AS (
    SELECT sensor_id, ts, device_id
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
),
visits AS (
    SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS visit_date,
           CAST(hour(timezone('UTC', ts)) AS INT) AS visit_hour, device_id,
           CAST(count(*) AS BIGINT) AS probe_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM probes
    GROUP BY ALL
),
classified AS (
    SELECT *,
           CAST((CAST(epoch(last_ts) AS BIGINT) - CAST(epoch(first_ts) AS BIGINT)) // 60 AS BIGINT) AS dwell_minutes
    FROM visits
)
SELECT sensor_id, visit_date, visit_hour,
       count(*) FILTER (WHERE dwell_minutes >= 1) AS footfall,
       count(*) FILTER (WHERE dwell_minutes >= 10) AS in_store
FROM classified
GROUP BY ALL
