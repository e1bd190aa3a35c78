-- The curated and the older readings table as one history, with changes and flags made anew.
WITH both_tables AS (
  SELECT 0 AS source, ingest_ts, sensor_id, "timestamp", temperature, humidity, co2 FROM metrics_history
  UNION ALL
  SELECT 1, NULL, Sensor_id, "TimeStamp", CAST(Temperature AS DOUBLE), CAST(Humidity AS DOUBLE), Co2 FROM legacy_readings
), merged AS (
  SELECT * FROM both_tables
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND coalesce(temperature BETWEEN -10 AND 50, true)
    AND coalesce(humidity BETWEEN 0 AND 100, true)
    AND coalesce(co2 BETWEEN 350 AND 5000, true)
  QUALIFY row_number() OVER (PARTITION BY sensor_id, "timestamp" ORDER BY source, ingest_ts,
    temperature DESC NULLS LAST, humidity DESC NULLS LAST, co2 DESC NULLS LAST) = 1
), filled AS (
  SELECT sensor_id, "timestamp",
    last_value(temperature IGNORE NULLS) OVER w AS temperature,
    last_value(humidity IGNORE NULLS) OVER w AS humidity,
    last_value(co2 IGNORE NULLS) OVER w AS co2
  FROM merged
  WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), changed AS (
  SELECT *, round(abs(temperature - lag(temperature) OVER w), 2) AS temp_delta,
    round(abs(humidity - lag(humidity) OVER w), 2) AS humid_delta,
    CAST(abs(co2 - lag(co2) OVER w) AS INTEGER) AS co2_delta
  FROM filled WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp")
)
SELECT *, temp_delta > 3 AS temp_anomaly, humid_delta > 4 AS humid_anomaly, co2_delta > 100 AS co2_anomaly,
  temp_delta > 3 OR humid_delta > 4 OR co2_delta > 100 AS anomaly, TIMESTAMP '2026-09-01 00:00:00' AS ingest_ts
FROM changed
