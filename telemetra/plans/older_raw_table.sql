-- The older raw readings table as stored.
SELECT "Sensor_id", "TimeStamp", "Temperature", "Humidity", "Co2" FROM legacy_readings
