-- Daily traffic over the event log read as probes.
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
)
SELECT sensor_id, visit_date, CAST(sum(probe_count) AS BIGINT) AS probe_count,
       CAST(count(*) AS BIGINT) AS unique_devices
FROM visits
GROUP BY ALL
