-- Per-batch peak new versus returning over the event log.
WITH probes AS (
    SELECT event_id AS seq,
           CAST(day(ts) * 24 + hour(ts) AS BIGINT) AS batch_id,
           event_type AS sensor_id,
           timezone('UTC', date_trunc('second', ts)) AS ts,
           CAST(user_id AS VARCHAR) AS device_id
    FROM events
    WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
),
probes_dated AS (
    SELECT *, CAST(timezone('UTC', ts) AS DATE) AS visit_date FROM probes
),
known AS (
    SELECT CAST(NULL AS VARCHAR) AS sensor_id, CAST(NULL AS VARCHAR) AS device_id,
           CAST(NULL AS TIMESTAMPTZ) AS first_seen, CAST(NULL AS BOOLEAN) AS unknown_time
    WHERE false
),
inserting AS (
    SELECT sensor_id, device_id, min(seq) AS ins_seq FROM probes_dated GROUP BY ALL
),
inserting_first AS (
    SELECT i.sensor_id, i.device_id, i.ins_seq, min(p.ts) AS ins_ts, CAST(timezone('UTC', min(p.ts)) AS DATE) AS ins_date
    FROM inserting i JOIN probes_dated p ON p.sensor_id = i.sensor_id AND p.device_id = i.device_id AND p.seq = i.ins_seq
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.sensor_id = i.sensor_id AND k.device_id = i.device_id)
    GROUP BY ALL
),
state AS (
    SELECT p.seq, p.batch_id, p.sensor_id, p.visit_date, p.device_id,
           CAST(count(*) OVER (PARTITION BY p.sensor_id, p.visit_date, p.device_id ORDER BY p.seq, p.ts) AS BIGINT) AS running_count,
           first_value(p.ts) OVER (PARTITION BY p.sensor_id, p.visit_date, p.device_id ORDER BY p.seq, p.ts) AS first_ts,
           p.ts AS last_ts,
           coalesce(p.visit_date = f.ins_date AND (p.seq > f.ins_seq OR (p.seq = f.ins_seq AND p.ts >= f.ins_ts)), false) AS is_new
    FROM probes_dated p LEFT JOIN inserting_first f ON f.sensor_id = p.sensor_id AND f.device_id = p.device_id
),
per_batch AS (
    SELECT sensor_id, visit_date, batch_id,
           CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS n,
           CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS o
    FROM state GROUP BY ALL
)
SELECT sensor_id, visit_date, max(n) AS new_devices, max(o) AS returning_devices FROM per_batch GROUP BY ALL
