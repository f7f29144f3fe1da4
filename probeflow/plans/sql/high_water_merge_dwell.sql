-- Fresh rows merged into dwell_report; each measure keeps the larger value.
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
incoming AS (
    SELECT sensor_id, visit_date,
           CAST(count(*) FILTER (WHERE is_footfall) AS BIGINT) AS footfall,
           CAST(count(*) FILTER (WHERE is_in_store) AS BIGINT) AS in_store,
           CAST(coalesce(sum(counted_minutes) // nullif(count(*) FILTER (WHERE is_footfall), 0), 0) AS BIGINT) AS avg_dwell_minutes
    FROM classified_flags
    GROUP BY ALL
),
both_sides AS (
    SELECT sensor_id, visit_date, footfall, in_store, avg_dwell_minutes FROM dwell_report
    UNION ALL SELECT sensor_id, visit_date, footfall, in_store, avg_dwell_minutes FROM incoming
)
SELECT sensor_id, visit_date, max(footfall) AS footfall, max(in_store) AS in_store, max(avg_dwell_minutes) AS avg_dwell_minutes
FROM both_sides GROUP BY ALL
