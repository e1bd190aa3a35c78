-- Every sensor's latest stored reading.
SELECT sensor_id, "timestamp", temperature, humidity, co2 FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp" DESC NULLS LAST, ingest_ts DESC NULLS LAST,
         temperature DESC NULLS LAST, humidity DESC NULLS LAST, co2 DESC NULLS LAST) AS rn
  FROM metrics_history
) WHERE rn = 1
