-- Alerts per sensor, reason and hour.
SELECT sensor_id, alert_reason, date_trunc('hour', "timestamp") AS "hour", count(*) AS alerts
FROM alert_log
GROUP BY 1, 2, 3
