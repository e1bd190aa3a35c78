-- The latest stored reading of sensor 7.
SELECT sensor_id, "timestamp", temperature, humidity, co2
FROM metrics_history
WHERE sensor_id = 7
ORDER BY "timestamp" DESC NULLS LAST, ingest_ts DESC NULLS LAST, temperature DESC NULLS LAST,
         humidity DESC NULLS LAST, co2 DESC NULLS LAST
LIMIT 1
