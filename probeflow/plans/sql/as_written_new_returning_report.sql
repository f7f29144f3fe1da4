-- The stored new-versus-returning table high-water-merged with the per-batch peaks.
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
    SELECT seq, batch_id, sensor_id, timezone('UTC', local_ts) AS ts, device_id,
           CASE WHEN regexp_matches(trim(signal, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(signal, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS rssi
    FROM feed_parsed
    WHERE accepted
),
probes_dated AS (
    SELECT *, CAST(timezone('UTC', ts) AS DATE) AS visit_date FROM probes
),
known AS (
    SELECT sensor_id, device_id, min(first_seen) AS first_seen, bool_or(first_seen IS NULL) AS unknown_time
    FROM device_history
    WHERE sensor_id IS NOT NULL AND device_id IS NOT NULL
    GROUP BY ALL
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
),
incoming AS (SELECT sensor_id, visit_date, max(n) AS new_devices, max(o) AS returning_devices FROM per_batch GROUP BY ALL),
both_sides AS (
    SELECT sensor_id, visit_date, new_devices, returning_devices FROM newold_report
    UNION ALL SELECT * FROM incoming
)
SELECT sensor_id, visit_date, max(new_devices) AS new_devices, max(returning_devices) AS returning_devices
FROM both_sides GROUP BY ALL
