-- The most in-store visitors present at one moment, counted anew at each arrival.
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
visitors AS (
    SELECT * FROM visits
    WHERE CAST(epoch(last_ts) AS BIGINT) - CAST(epoch(first_ts) AS BIGINT) >= 600
),
present AS (
    SELECT a.sensor_id, a.visit_date, a.first_ts AS moment, count(*) AS present
    FROM (SELECT DISTINCT sensor_id, visit_date, first_ts FROM visitors) a
    JOIN visitors b ON b.sensor_id = a.sensor_id AND b.visit_date = a.visit_date
                   AND b.first_ts <= a.first_ts AND b.last_ts >= a.first_ts
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, visit_date ORDER BY present DESC, moment) AS place
    FROM present
)
SELECT d.sensor_id, d.visit_date, CAST(coalesce(r.present, 0) AS BIGINT) AS max_present, r.moment AS reached_at
FROM (SELECT DISTINCT sensor_id, visit_date FROM visits) d
LEFT JOIN ranked r ON r.sensor_id = d.sensor_id AND r.visit_date = d.visit_date AND r.place = 1
