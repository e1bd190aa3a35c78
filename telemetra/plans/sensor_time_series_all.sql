-- Every sensor's stored readings averaged per exact timestamp.
SELECT sensor_id, "timestamp", avg(humidity) AS humidity, avg(temperature) AS temperature, avg(co2) AS co2_level
FROM metrics_history
GROUP BY sensor_id, "timestamp"
