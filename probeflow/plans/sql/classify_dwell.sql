-- Dwell minutes and footfall / in-store flags per visit.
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
),
classified_flags AS (
    SELECT *, dwell_minutes >= 1 AS is_footfall, dwell_minutes >= 10 AS is_in_store,
           CASE WHEN dwell_minutes >= 1 THEN dwell_minutes ELSE 0 END AS counted_minutes
    FROM classified
)
SELECT sensor_id, visit_date, device_id, dwell_minutes, is_footfall, is_in_store, counted_minutes FROM classified_flags
