-- Alert episodes per sensor and rule, from the view deduplicated_readings.
WITH judged AS (
  SELECT sensor_id, "timestamp" AS seen, r.reason, r.v, r.fires, r.worst FROM deduplicated_readings,
  UNNEST([
    {'reason': 'temperature too high', 'v': temperature, 'fires': temperature > 26, 'worst': 1},
    {'reason': 'temperature too low', 'v': temperature, 'fires': temperature < 17, 'worst': -1},
    {'reason': 'co2 level too high', 'v': CAST(co2 AS DOUBLE), 'fires': co2 > 1500, 'worst': 1},
    {'reason': 'humidity too low', 'v': humidity, 'fires': humidity < 40, 'worst': -1},
    {'reason': 'humidity too high', 'v': humidity, 'fires': humidity > 60, 'worst': 1}
  ]) AS u(r)
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND r.v IS NOT NULL AND NOT isnan(r.v)
), numbered AS (
  SELECT *, lead(seen) OVER w AS next_at,
    row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, reason, fires ORDER BY seen) AS island
  FROM judged WINDOW w AS (PARTITION BY sensor_id, reason ORDER BY seen)
)
SELECT sensor_id, reason AS alert_reason,
  CAST(min(seen) AT TIME ZONE 'UTC' AS TIMESTAMP) AS started_at,
  CAST(max(seen) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_at,
  CAST(CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AT TIME ZONE 'UTC' AS TIMESTAMP) AS resolved_at,
  count(*) AS readings,
  CASE WHEN any_value(worst) > 0 THEN max(v) ELSE min(v) END AS peak
FROM numbered WHERE fires GROUP BY sensor_id, reason, island
