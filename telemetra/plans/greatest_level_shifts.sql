-- Where each sensor's daily levels changed most, from the view deduplicated_readings.
WITH long AS (
  SELECT sensor_id, u.m.name AS measurement, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
    round(CAST(CAST(u.m.v AS VARCHAR) AS DECIMAL(18, 9)), 2) AS v
  FROM deduplicated_readings,
  UNNEST([
    {'name': 'temperature', 'v': temperature, 'low': -10, 'high': 50},
    {'name': 'humidity', 'v': humidity, 'low': 0, 'high': 100},
    {'name': 'co2', 'v': CAST(co2 AS DOUBLE), 'low': 350, 'high': 5000}
  ]) AS u(m)
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND u.m.v BETWEEN u.m.low AND u.m.high
), placed AS (
  SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY sensor_id, measurement, day) AS n
  FROM long WINDOW w AS (PARTITION BY sensor_id, measurement, day ORDER BY v)
), levels AS (
  -- Twice the median, in hundredths.
  SELECT sensor_id, measurement, day, CAST((min(v) + max(v)) * 100 AS BIGINT) AS level
  FROM placed WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
), summed AS (
  SELECT *, row_number() OVER w AS k, sum(level) OVER w AS part, lead(day) OVER w AS next_day,
    count(*) OVER (PARTITION BY sensor_id, measurement) AS n, sum(level) OVER (PARTITION BY sensor_id, measurement) AS whole
  FROM levels WINDOW w AS (PARTITION BY sensor_id, measurement ORDER BY day)
), best AS (
  SELECT * FROM summed WHERE k < n AND n * part <> k * whole
  QUALIFY row_number() OVER (PARTITION BY sensor_id, measurement ORDER BY abs(n * part - k * whole) DESC, k) = 1
)
SELECT sensor_id, measurement, next_day AS shifted_on,
  CAST(part AS DOUBLE) / k / 200 AS level_before, CAST(whole - part AS DOUBLE) / (n - k) / 200 AS level_after
FROM best
