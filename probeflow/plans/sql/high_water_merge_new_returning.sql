-- Fresh rows merged into newold_report; each measure keeps the larger value.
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
),
incoming AS (
    SELECT sensor_id, visit_date,
           CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_devices,
           CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_devices
    FROM flagged
    GROUP BY ALL
),
both_sides AS (
    SELECT sensor_id, visit_date, new_devices, returning_devices FROM newold_report
    UNION ALL SELECT sensor_id, visit_date, new_devices, returning_devices FROM incoming
)
SELECT sensor_id, visit_date, max(new_devices) AS new_devices, max(returning_devices) AS returning_devices
FROM both_sides GROUP BY ALL
