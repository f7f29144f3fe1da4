-- Accepted, rejected and late lines per sensor and hour of arrival.
WITH feed_fields AS (
    SELECT seq, batch_id, value, received_at, string_split(value, chr(9)) AS parts
    FROM probe_lines
),
feed_typed AS (
    SELECT seq, batch_id, value, received_at, len(parts) AS n_fields,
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
)
SELECT CASE WHEN contains(value, chr(9)) THEN parts_head ELSE '' END AS sensor_id,
       CAST(timezone('UTC', received_at) AS DATE) AS arrival_date,
       CAST(hour(timezone('UTC', received_at)) AS INTEGER) AS arrival_hour,
       CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS accepted_lines,
       CAST(count(*) FILTER (WHERE NOT accepted) AS BIGINT) AS rejected_lines,
       count(*) FILTER (WHERE accepted AND received_at > timezone('UTC', local_ts) + INTERVAL 60 MINUTE)
           / nullif(count(*) FILTER (WHERE accepted), 0) AS late_share
FROM (SELECT *, string_split(value, chr(9))[1] AS parts_head FROM feed_parsed)
GROUP BY ALL
