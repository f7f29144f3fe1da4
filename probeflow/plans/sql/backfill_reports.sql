-- Rows that each report has on each date of the archive.
WITH probes AS (
    SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS visit_date, hour(timezone('UTC', ts)) AS visit_hour
    FROM probe_archive
    WHERE ts IS NOT NULL AND length(sensor_id) > 0 AND length(device_id) > 0
)
SELECT report, visit_date, count(DISTINCT sensor_id) AS rows
FROM probes CROSS JOIN (VALUES ('traffic_report'), ('dwell_report'), ('newold_report')) AS r(report)
GROUP BY ALL
UNION ALL
SELECT 'hourly_report', visit_date, count(DISTINCT (sensor_id, visit_hour))
FROM probes
GROUP BY ALL
