-- Every visit flagged as in history and as new.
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
known AS (
    SELECT sensor_id, device_id, min(first_seen) AS first_seen, bool_or(first_seen IS NULL) AS unknown_time
    FROM device_history
    WHERE sensor_id IS NOT NULL AND device_id IS NOT NULL
    GROUP BY ALL
),
probe_pairs AS (
    SELECT sensor_id, device_id, min(first_ts) AS first_probe_ts FROM visits GROUP BY ALL
),
pair_dates AS (
    SELECT p.sensor_id, p.device_id, k.sensor_id IS NOT NULL AS in_history,
           CASE WHEN coalesce(k.unknown_time, false) THEN NULL
                WHEN k.first_seen IS NULL OR p.first_probe_ts < k.first_seen THEN CAST(timezone('UTC', p.first_probe_ts) AS DATE)
                ELSE CAST(timezone('UTC', k.first_seen) AS DATE) END AS first_date
    FROM probe_pairs p LEFT JOIN known k ON k.sensor_id = p.sensor_id AND k.device_id = p.device_id
),
flagged AS (
    SELECT v.*, d.in_history, coalesce(v.visit_date = d.first_date, false) AS is_new
    FROM visits v JOIN pair_dates d ON d.sensor_id = v.sensor_id AND d.device_id = v.device_id
)
SELECT sensor_id, visit_date, device_id, in_history, is_new FROM flagged
