-- Older alerts with their sensor's readings around them, from the view rebuilt_history.
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM legacy_alerts)
, before AS (
  SELECT n, h."timestamp" AS reading_at, temperature, humidity, co2, anomaly
  FROM numbered a ASOF JOIN rebuilt_history h ON a.Sensor_id = h.sensor_id AND a."TimeStamp" >= h."timestamp"
), after AS (
  SELECT n, h."timestamp" AS next_at
  FROM numbered a ASOF JOIN rebuilt_history h ON a.Sensor_id = h.sensor_id AND a."TimeStamp" < h."timestamp"
)
SELECT Sensor_id, "TimeStamp", error_Type, Problem_message, reading_at, temperature, humidity, co2, anomaly, next_at
FROM numbered LEFT JOIN before USING (n) LEFT JOIN after USING (n)
