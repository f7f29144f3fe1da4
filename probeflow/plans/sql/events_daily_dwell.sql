-- Dwell report over the event log read as probes.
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
SELECT sensor_id, visit_date,
       CAST(count(*) FILTER (WHERE is_footfall) AS BIGINT) AS footfall,
       CAST(count(*) FILTER (WHERE is_in_store) AS BIGINT) AS in_store,
       CAST(coalesce(sum(counted_minutes) // nullif(count(*) FILTER (WHERE is_footfall), 0), 0) AS BIGINT) AS avg_dwell_minutes
FROM classified_flags
GROUP BY ALL
