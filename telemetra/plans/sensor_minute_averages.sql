-- Per sensor and tumbling minute: mean temperature, humidity and CO2, and the reading count.
SELECT sensor_id, date_trunc('minute', "timestamp") AS window_start,
       date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(co2) AS avg_co2,
       count(*) AS readings
FROM metrics_history
GROUP BY 1, 2, 3
