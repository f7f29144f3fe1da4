-- Stored dwell rows against an exact recomputation on the archive's dates.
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
),
computed AS (
    SELECT sensor_id, visit_date,
           CAST(count(*) FILTER (WHERE is_footfall) AS BIGINT) AS footfall,
           CAST(count(*) FILTER (WHERE is_in_store) AS BIGINT) AS in_store,
           CAST(coalesce(sum(counted_minutes) // nullif(count(*) FILTER (WHERE is_footfall), 0), 0) AS BIGINT) AS avg_dwell_minutes
    FROM classified_flags
    GROUP BY ALL
),
stored AS (
    SELECT * FROM dwell_report WHERE visit_date IN (SELECT visit_date FROM computed)
)
SELECT coalesce(s.sensor_id, c.sensor_id) AS sensor_id, coalesce(s.visit_date, c.visit_date) AS visit_date,
       s.footfall AS stored_footfall, c.footfall AS computed_footfall,
       s.in_store AS stored_in_store, c.in_store AS computed_in_store,
       s.avg_dwell_minutes AS stored_avg_dwell_minutes, c.avg_dwell_minutes AS computed_avg_dwell_minutes,
       coalesce(s.sensor_id IS NOT NULL AND c.sensor_id IS NOT NULL AND s.footfall = c.footfall
                AND s.in_store = c.in_store AND s.avg_dwell_minutes = c.avg_dwell_minutes, false) AS matches
FROM stored s FULL OUTER JOIN computed c ON s.sensor_id = c.sensor_id AND s.visit_date = c.visit_date
