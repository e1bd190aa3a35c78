-- The 50 most recent stored alerts, numbered.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, sensor_id, alert_reason) AS INTEGER) AS position,
         sensor_id, alert_reason, "timestamp"
  FROM alert_log
) WHERE position <= 50
ORDER BY position
