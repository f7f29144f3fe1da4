-- The stored dwell table high-water-merged with the per-batch peaks.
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
),
incoming AS (
    SELECT sensor_id, visit_date, max(footfall) AS footfall, max(in_store) AS in_store,
           max(avg_dwell_minutes) AS avg_dwell_minutes
    FROM batch_rows GROUP BY ALL
),
both_sides AS (
    SELECT sensor_id, visit_date, footfall, in_store, avg_dwell_minutes FROM dwell_report
    UNION ALL SELECT * FROM incoming
)
SELECT sensor_id, visit_date, max(footfall) AS footfall, max(in_store) AS in_store, max(avg_dwell_minutes) AS avg_dwell_minutes
FROM both_sides GROUP BY ALL
