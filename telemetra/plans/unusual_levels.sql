-- Readings far from their sensor's usual level at that hour, from the view deduplicated_readings.
WITH long AS (
  SELECT sensor_id, "timestamp" AT TIME ZONE 'UTC' AS seen, u.m.name AS measurement,
    CAST(round(CAST(CAST(u.m.v AS VARCHAR) AS DECIMAL(18, 9)), 2) AS DECIMAL(18, 5)) AS v
  FROM deduplicated_readings,
  UNNEST([
    {'name': 'temperature', 'v': temperature, 'low': -10, 'high': 50},
    {'name': 'humidity', 'v': humidity, 'low': 0, 'high': 100},
    {'name': 'co2', 'v': CAST(co2 AS DOUBLE), 'low': 350, 'high': 5000}
  ]) AS u(m)
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND u.m.v BETWEEN u.m.low AND u.m.high
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, measurement, hour(seen) ORDER BY v) AS place,
    count(*) OVER (PARTITION BY sensor_id, measurement, hour(seen)) AS n
  FROM long
), usual AS (
  SELECT sensor_id, measurement, hour(seen) AS h, any_value(n) AS n, CAST((min(v) + max(v)) * 0.5 AS DECIMAL(18, 5)) AS usual
  FROM placed WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
), away AS (
  SELECT l.*, u.usual, u.n, u.h, abs(l.v - u.usual) AS d,
    row_number() OVER (PARTITION BY l.sensor_id, l.measurement, u.h ORDER BY abs(l.v - u.usual)) AS place
  FROM long l JOIN usual u ON l.sensor_id = u.sensor_id AND l.measurement = u.measurement AND hour(l.seen) = u.h
), spread AS (
  SELECT sensor_id, measurement, h, CAST((min(d) + max(d)) * 0.5 AS DECIMAL(18, 5)) AS spread
  FROM away WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
)
SELECT sensor_id, seen AS "timestamp", measurement, CAST(v AS DOUBLE) AS "value", CAST(usual AS DOUBLE) AS usual, CAST(spread AS DOUBLE) AS spread
FROM away JOIN spread USING (sensor_id, measurement, h)
WHERE n >= 10 AND spread > 0 AND d > 6 * spread
