-- Seconds beyond the alert limits per sensor and day, from the view deduplicated_readings.
WITH long AS (
  SELECT sensor_id, u.m.name AS measurement, epoch_us("timestamp") AS moment, u.m.v AS v, u.m.high_limit, u.m.low_limit
  FROM deduplicated_readings,
  UNNEST([
    {'name': 'temperature', 'v': temperature, 'low': -10, 'high': 50, 'low_limit': 17, 'high_limit': 26},
    {'name': 'humidity', 'v': humidity, 'low': 0, 'high': 100, 'low_limit': 40, 'high_limit': 60},
    {'name': 'co2', 'v': CAST(co2 AS DOUBLE), 'low': 350, 'high': 5000, 'low_limit': NULL, 'high_limit': 1500}
  ]) AS u(m)
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND u.m.v BETWEEN u.m.low AND u.m.high
), held AS (
  SELECT *, least(lead(moment) OVER (PARTITION BY sensor_id, measurement ORDER BY moment), moment + 3600000000) AS until FROM long
  QUALIFY lead(moment) OVER (PARTITION BY sensor_id, measurement ORDER BY moment) IS NOT NULL
), parts AS (
  -- A value is held for an hour moment most, so it reaches into one more day moment most.
  SELECT *, moment // 86400000000 AS d, least(until, (moment // 86400000000 + 1) * 86400000000) - moment AS us FROM held
  UNION ALL
  SELECT *, until // 86400000000, until - until // 86400000000 * 86400000000 FROM held WHERE until // 86400000000 > moment // 86400000000
)
SELECT sensor_id, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, measurement, sum(us) / 1e6 AS covered_s,
  sum(CASE WHEN v > high_limit THEN us ELSE 0 END) / 1e6 AS too_high_s,
  CASE WHEN measurement <> 'co2' THEN sum(CASE WHEN v < low_limit THEN us ELSE 0 END) / 1e6 END AS too_low_s,
  sum(v * us) / sum(us) AS average
FROM parts WHERE us > 0 GROUP BY sensor_id, d, measurement
