-- Silences longer than an hour between a sensor's consecutive distinct stored reading times.
WITH t AS (
  SELECT DISTINCT sensor_id, "timestamp" FROM metrics_history WHERE "timestamp" IS NOT NULL
), g AS (
  SELECT sensor_id, lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS gap_start, "timestamp" AS gap_end
  FROM t
)
SELECT sensor_id, gap_start, gap_end, CAST((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS DOUBLE) AS gap_seconds
FROM g
WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 > 3600
