-- Distinct stored sensor ids as text, numbered in numeric order.
SELECT CAST(row_number() OVER (ORDER BY sensor_id) AS INTEGER) AS position, CAST(sensor_id AS VARCHAR) AS sensor_id
FROM (SELECT DISTINCT sensor_id FROM metrics_history WHERE sensor_id IS NOT NULL)
ORDER BY position
