-- New versus returning over the event log with an empty history.
WITH probes AS (
    SELECT event_id AS seq,
           CAST(day(ts) * 24 + hour(ts) AS BIGINT) AS batch_id,
           event_type AS sensor_id,
           timezone('UTC', date_trunc('second', ts)) AS ts,
           CAST(user_id AS VARCHAR) AS device_id
    FROM events
    WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
),
visits AS (
    SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS visit_date, device_id,
           CAST(count(*) AS BIGINT) AS probe_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM probes
    GROUP BY ALL
),
known AS (
    SELECT CAST(NULL AS VARCHAR) AS sensor_id, CAST(NULL AS VARCHAR) AS device_id,
           CAST(NULL AS TIMESTAMPTZ) AS first_seen, CAST(NULL AS BOOLEAN) AS unknown_time
    WHERE false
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
SELECT sensor_id, visit_date,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_devices,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_devices
FROM flagged
GROUP BY ALL
