-- Corrections from the stored curated table to the view rebuilt_history.
WITH old AS (
  SELECT sensor_id, "timestamp", count(*) AS old_rows,
    any_value(row(temperature, humidity, co2, temp_delta, humid_delta, co2_delta, temp_anomaly, humid_anomaly, co2_anomaly, anomaly)) AS v
  FROM metrics_history GROUP BY ALL
), new AS (
  SELECT *, row(temperature, humidity, co2, temp_delta, humid_delta, co2_delta, temp_anomaly, humid_anomaly, co2_anomaly, anomaly) AS v
  FROM rebuilt_history
)
SELECT sensor_id, "timestamp",
  CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' ELSE 'changed' END AS change,
  coalesce(old_rows, 0) AS old_rows,
  temperature, humidity, co2, temp_delta, humid_delta, co2_delta, temp_anomaly, humid_anomaly, co2_anomaly, anomaly
FROM old o FULL JOIN new n USING (sensor_id, "timestamp")
WHERE NOT coalesce(old_rows = 1 AND o.v IS NOT DISTINCT FROM n.v, false)
