-- Devices heard by a sensor in four or more clock hours on three or more dates.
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
daily AS (
    SELECT sensor_id, device_id, CAST(timezone('UTC', ts) AS DATE) AS visit_date,
           count(DISTINCT hour(timezone('UTC', ts))) AS hours, count(*) AS n, max(ts) AS last_ts
    FROM probes
    GROUP BY ALL
)
SELECT sensor_id, device_id, count(*) FILTER (WHERE hours >= 4) AS long_days,
       CAST(sum(n) AS BIGINT) AS probe_count, max(last_ts) AS last_ts
FROM daily
GROUP BY ALL
HAVING long_days >= 3
