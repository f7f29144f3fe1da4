-- Values of the stored reports that differ from those of all probes, on dates with probes.
WITH feed_fields AS (
    SELECT seq, batch_id, value, string_split(value, chr(9)) AS parts
    FROM probe_lines
),
feed_typed AS (
    SELECT seq, batch_id, value, len(parts) AS n_fields,
           parts[1] AS sensor_id, parts[2] AS stamp, parts[3] AS device_id, parts[4] AS signal,
           CASE WHEN regexp_matches(parts[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND TRY_CAST(substr(parts[2], 12, 2) AS INTEGER) <= 23
                 AND TRY_CAST(substr(parts[2], 15, 2) AS INTEGER) <= 59
                 AND TRY_CAST(substr(parts[2], 18, 2) AS INTEGER) <= 59
                THEN try_strptime(substr(parts[2], 1, 10) || ' ' || substr(parts[2], 12, 8), '%Y-%m-%d %H:%M:%S')
           END AS local_ts
    FROM feed_fields
),
feed_parsed AS (
    SELECT *, coalesce(n_fields >= 3 AND length(sensor_id) > 0 AND length(device_id) > 0 AND local_ts IS NOT NULL, false) AS accepted
    FROM feed_typed
),
probes AS (
    SELECT sensor_id, ts, device_id
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
    UNION ALL
    SELECT sensor_id, timezone('UTC', local_ts), device_id FROM feed_parsed WHERE accepted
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
    FROM classified_flags v JOIN pair_dates d ON d.sensor_id = v.sensor_id AND d.device_id = v.device_id
),
summary AS (
    SELECT sensor_id, visit_date,
           CAST(sum(probe_count) AS BIGINT) AS probe_count,
           CAST(count(*) AS BIGINT) AS unique_devices,
           CAST(count(*) FILTER (WHERE is_footfall) AS BIGINT) AS footfall,
           CAST(count(*) FILTER (WHERE is_in_store) AS BIGINT) AS in_store,
           CAST(coalesce(sum(counted_minutes) // nullif(count(*) FILTER (WHERE is_footfall), 0), 0) AS BIGINT) AS avg_dwell_minutes,
           CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_devices,
           CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_devices
    FROM flagged
    GROUP BY ALL
),
hours AS (
    SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS visit_date, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS visit_hour,
           count(*) AS probe_count, count(DISTINCT device_id) AS unique_devices
    FROM probes
    GROUP BY ALL
),
compared(report, sensor_id, period_start, measure, stored, corrected) AS (
    SELECT 'traffic', sensor_id, CAST(visit_date AS TIMESTAMP), 'probe_count', s.probe_count, c.probe_count
    FROM (SELECT * FROM traffic_report SEMI JOIN summary USING (visit_date)) s FULL JOIN summary c USING (sensor_id, visit_date)
    UNION ALL
    SELECT 'traffic', sensor_id, CAST(visit_date AS TIMESTAMP), 'unique_devices', s.unique_devices, c.unique_devices
    FROM (SELECT * FROM traffic_report SEMI JOIN summary USING (visit_date)) s FULL JOIN summary c USING (sensor_id, visit_date)
    UNION ALL
    SELECT 'dwell', sensor_id, CAST(visit_date AS TIMESTAMP), 'footfall', s.footfall, c.footfall
    FROM (SELECT * FROM dwell_report SEMI JOIN summary USING (visit_date)) s FULL JOIN summary c USING (sensor_id, visit_date)
    UNION ALL
    SELECT 'dwell', sensor_id, CAST(visit_date AS TIMESTAMP), 'in_store', s.in_store, c.in_store
    FROM (SELECT * FROM dwell_report SEMI JOIN summary USING (visit_date)) s FULL JOIN summary c USING (sensor_id, visit_date)
    UNION ALL
    SELECT 'dwell', sensor_id, CAST(visit_date AS TIMESTAMP), 'avg_dwell_minutes', s.avg_dwell_minutes, c.avg_dwell_minutes
    FROM (SELECT * FROM dwell_report SEMI JOIN summary USING (visit_date)) s FULL JOIN summary c USING (sensor_id, visit_date)
    UNION ALL
    SELECT 'newold', sensor_id, CAST(visit_date AS TIMESTAMP), 'new_devices', s.new_devices, c.new_devices
    FROM (SELECT * FROM newold_report SEMI JOIN summary USING (visit_date)) s FULL JOIN summary c USING (sensor_id, visit_date)
    UNION ALL
    SELECT 'newold', sensor_id, CAST(visit_date AS TIMESTAMP), 'returning_devices', s.returning_devices, c.returning_devices
    FROM (SELECT * FROM newold_report SEMI JOIN summary USING (visit_date)) s FULL JOIN summary c USING (sensor_id, visit_date)
    UNION ALL
    SELECT 'hourly', sensor_id, CAST(visit_date AS TIMESTAMP) + to_hours(CAST(visit_hour AS INTEGER)), 'probe_count', s.probe_count, c.probe_count
    FROM (SELECT * FROM hourly_report SEMI JOIN summary USING (visit_date)) s FULL JOIN hours c USING (sensor_id, visit_date, visit_hour)
    UNION ALL
    SELECT 'hourly', sensor_id, CAST(visit_date AS TIMESTAMP) + to_hours(CAST(visit_hour AS INTEGER)), 'unique_devices', s.unique_devices, c.unique_devices
    FROM (SELECT * FROM hourly_report SEMI JOIN summary USING (visit_date)) s FULL JOIN hours c USING (sensor_id, visit_date, visit_hour)
)
SELECT report, sensor_id, timezone('UTC', period_start) AS period_start, measure, stored, corrected
FROM compared
WHERE stored IS DISTINCT FROM corrected
