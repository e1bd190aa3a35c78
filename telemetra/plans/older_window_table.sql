-- The older per-window averages table as stored.
SELECT "Sensor_id", "Window_start", "avg_Temp", "avg_Humidity", "avg_Co2" FROM legacy_windows
