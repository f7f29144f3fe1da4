-- Hourly traffic under a 60-minute watermark, one micro-batch per arrival batch.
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
per_batch AS (SELECT batch_id, max(ts) AS batch_max FROM probes GROUP BY ALL),
marks AS (
    SELECT batch_id,
           max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 60 MINUTE AS watermark
    FROM per_batch
),
kept AS (
    SELECT p.* FROM probes p JOIN marks m ON m.batch_id = p.batch_id
    WHERE m.watermark IS NULL OR p.ts > m.watermark
),
hourly_visits AS (
    SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS visit_date,
           CAST(hour(timezone('UTC', ts)) AS INTEGER) AS visit_hour, device_id,
           CAST(count(*) AS BIGINT) AS probe_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM kept
    GROUP BY ALL
)
SELECT sensor_id, visit_date, visit_hour, CAST(sum(probe_count) AS BIGINT) AS probe_count,
       CAST(count(*) AS BIGINT) AS unique_devices
FROM hourly_visits
GROUP BY ALL
