-- Per-batch peak hourly traffic over the event log.
WITH probes AS (
    SELECT event_id AS seq,
           CAST(day(ts) * 24 + hour(ts) AS BIGINT) AS batch_id,
           event_type AS sensor_id,
           timezone('UTC', date_trunc('second', ts)) AS ts,
           CAST(user_id AS VARCHAR) AS device_id
    FROM events
    WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
),
hourly_state AS (
    SELECT batch_id, sensor_id, CAST(timezone('UTC', ts) AS DATE) AS visit_date,
           CAST(hour(timezone('UTC', ts)) AS INTEGER) AS visit_hour,
           CAST(count(*) OVER (PARTITION BY sensor_id, CAST(timezone('UTC', ts) AS DATE), hour(timezone('UTC', ts)), device_id ORDER BY seq, ts) AS BIGINT) AS running_count
    FROM probes
),
per_batch AS (
    SELECT sensor_id, visit_date, visit_hour, batch_id, CAST(sum(running_count) AS BIGINT) AS p, CAST(count(*) AS BIGINT) AS u
    FROM hourly_state GROUP BY ALL
)
SELECT sensor_id, visit_date, visit_hour, max(p) AS probe_count, max(u) AS unique_devices FROM per_batch GROUP BY ALL
