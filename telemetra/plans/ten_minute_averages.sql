-- Trailing ten-minute averages, from the view deduplicated_readings.
WITH valid AS (
  SELECT sensor_id, "timestamp" AT TIME ZONE 'UTC' AS seen,
    CASE WHEN temperature BETWEEN -10 AND 50 THEN temperature END AS temperature,
    CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS humidity,
    CASE WHEN co2 BETWEEN 350 AND 5000 THEN co2 END AS co2
  FROM deduplicated_readings WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT sensor_id, seen AS "timestamp", count(*) OVER w AS readings,
  avg(temperature) OVER w AS avg_temperature, avg(humidity) OVER w AS avg_humidity, avg(co2) OVER w AS avg_co2
FROM valid
WINDOW w AS (PARTITION BY sensor_id ORDER BY seen RANGE BETWEEN INTERVAL '599999999 microseconds' PRECEDING AND CURRENT ROW)
