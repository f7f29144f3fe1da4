-- Devices heard again in the weeks after their first, per sensor and first week.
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
all_probes AS (
    SELECT sensor_id, device_id, ts FROM probes
    UNION ALL
    SELECT sensor_id, device_id, ts FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
),
known AS (
    SELECT sensor_id, device_id, first_seen FROM device_history
    WHERE sensor_id IS NOT NULL AND device_id IS NOT NULL
),
pairs AS (
    SELECT sensor_id, device_id, date_trunc('week', timezone('UTC', min(ts))) AS first_week
    FROM (SELECT * FROM all_probes UNION ALL SELECT sensor_id, device_id, first_seen FROM known)
    WHERE (sensor_id, device_id) NOT IN (SELECT (sensor_id, device_id) FROM known WHERE first_seen IS NULL)
    GROUP BY ALL
),
cohorts AS (
    SELECT sensor_id, first_week, count(*) AS cohort_size FROM pairs GROUP BY ALL
),
weeks AS (
    SELECT DISTINCT sensor_id, device_id, date_trunc('week', timezone('UTC', ts)) AS week FROM all_probes
)
SELECT p.sensor_id, CAST(p.first_week AS DATE) AS first_week,
       CAST(date_diff('day', p.first_week, w.week) // 7 AS INTEGER) AS weeks_later,
       CAST(count(*) AS BIGINT) AS devices, CAST(any_value(c.cohort_size) AS BIGINT) AS cohort_size
FROM pairs p
JOIN weeks w ON w.sensor_id = p.sensor_id AND w.device_id = p.device_id
JOIN cohorts c ON c.sensor_id = p.sensor_id AND c.first_week = p.first_week
GROUP BY ALL
