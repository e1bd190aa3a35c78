-- Sensor 7's stored readings averaged per exact timestamp, ascending.
SELECT "timestamp", avg(humidity) AS humidity, avg(temperature) AS temperature, avg(co2) AS co2_level
FROM metrics_history
WHERE sensor_id = 7
GROUP BY "timestamp"
ORDER BY "timestamp"
