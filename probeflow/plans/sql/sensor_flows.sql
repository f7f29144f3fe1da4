-- Moves between sensors: pairs of stops with no other stop of the device between them.
WITH stops AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS visit_date, lower(device_id) AS device, sensor_id, min(ts) AS start
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY visit_date, device ORDER BY start, sensor_id) AS place FROM stops
)
SELECT a.sensor_id AS from_sensor_id, b.sensor_id AS to_sensor_id,
       CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT a.device) AS BIGINT) AS devices
FROM numbered a
JOIN numbered b ON b.visit_date = a.visit_date AND b.device = a.device AND b.place = a.place + 1
GROUP BY ALL
