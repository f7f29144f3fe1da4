-- Visits per sensor and date by length of stay.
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
),
classified AS (
    SELECT *,
           CAST((CAST(epoch(last_ts) AS BIGINT) - CAST(epoch(first_ts) AS BIGINT)) // 60 AS BIGINT) AS dwell_minutes
    FROM visits
)
SELECT sensor_id, visit_date,
       count(*) FILTER (WHERE dwell_minutes = 0) AS minutes_0,
       count(*) FILTER (WHERE dwell_minutes BETWEEN 1 AND 9) AS minutes_1_9,
       count(*) FILTER (WHERE dwell_minutes BETWEEN 10 AND 29) AS minutes_10_29,
       count(*) FILTER (WHERE dwell_minutes >= 30) AS minutes_30_up
FROM classified
GROUP BY ALL
