-- Per week of probe time: its probes and visits, the (sensor, device) pairs that the
-- history lacked until then, and all pairs in the history afterwards.
WITH probes AS (
    SELECT sensor_id, device_id, CAST(ts AS DATE) AS day, CAST(date_trunc('week', ts) AS DATE) AS week_start
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
),
known AS (
    SELECT DISTINCT sensor_id, device_id FROM device_history WHERE sensor_id IS NOT NULL AND device_id IS NOT NULL
),
arrived AS (
    SELECT week_start, count(*) AS new_pairs
    FROM (
        SELECT min(week_start) AS week_start FROM probes ANTI JOIN known USING (sensor_id, device_id) GROUP BY sensor_id, device_id
    )
    GROUP BY week_start
),
weeks AS (
    SELECT week_start, count(*) AS probe_count, count(DISTINCT (sensor_id, day, device_id)) AS visits FROM probes GROUP BY week_start
)
SELECT
    week_start,
    probe_count,
    visits,
    coalesce(new_pairs, 0) AS new_pairs,
    CAST((SELECT count(*) FROM known) + sum(coalesce(new_pairs, 0)) OVER (ORDER BY week_start) AS BIGINT) AS history_pairs
FROM weeks LEFT JOIN arrived USING (week_start)
