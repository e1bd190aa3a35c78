-- The older alerts table as stored.
SELECT "Sensor_id", "TimeStamp", "error_Type", "Problem_message" FROM legacy_alerts
