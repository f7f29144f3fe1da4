-- Per-batch peak dwell over the event log.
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
state AS (
    SELECT p.seq, p.batch_id, p.sensor_id, p.visit_date, p.device_id,
           CAST(count(*) OVER (PARTITION BY p.sensor_id, p.visit_date, p.device_id ORDER BY p.seq, p.ts) AS BIGINT) AS running_count,
           first_value(p.ts) OVER (PARTITION BY p.sensor_id, p.visit_date, p.device_id ORDER BY p.seq, p.ts) AS first_ts,
           p.ts AS last_ts,
           CAST(NULL AS BOOLEAN) AS is_new
    FROM probes_dated p 
),
elapsed AS (
    SELECT *, CAST(trunc((CAST(epoch(last_ts) AS BIGINT) - CAST(epoch(first_ts) AS BIGINT)) / 60.0) AS BIGINT) AS e FROM state
),
batch_rows AS (
    SELECT sensor_id, visit_date, batch_id,
           CAST(count(*) FILTER (WHERE e >= 1) AS BIGINT) AS footfall,
           CAST(count(*) FILTER (WHERE e >= 10) AS BIGINT) AS in_store,
           CAST(coalesce(sum(e) FILTER (WHERE e >= 1) // nullif(count(*) FILTER (WHERE e >= 1), 0), 0) AS BIGINT) AS avg_dwell_minutes
    FROM elapsed GROUP BY ALL
)
SELECT sensor_id, visit_date, max(footfall) AS footfall, max(in_store) AS in_store,
       max(avg_dwell_minutes) AS avg_dwell_minutes
FROM batch_rows GROUP BY ALL
