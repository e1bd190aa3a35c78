-- Each curated reading (one batch, fixed processing time) as one metrics message.
WITH env AS (
  SELECT "partition", "offset", "timestamp" AS envelope_ts,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM cleaned_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS ok FROM env
), m AS (
  SELECT "partition", "offset", envelope_ts,
    CASE WHEN ok THEN CASE WHEN json_type(txt, '$.sensor_id') IN ('BIGINT', 'UBIGINT')
                           THEN TRY_CAST(json_extract_string(txt, '$.sensor_id') AS INTEGER) END END AS sensor_id,
    CASE WHEN ok THEN CASE WHEN json_type(txt, '$.timestamp') = 'VARCHAR' THEN json_extract_string(txt, '$.timestamp') END END AS ts_t,
    CASE WHEN ok THEN CASE WHEN json_type(txt, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                             OR json_extract_string(txt, '$.temperature') IN ('NaN', 'Infinity', '-Infinity')
                           THEN TRY_CAST(json_extract_string(txt, '$.temperature') AS DOUBLE) END END AS temperature,
    CASE WHEN ok THEN CASE WHEN json_type(txt, '$.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                             OR json_extract_string(txt, '$.humidity') IN ('NaN', 'Infinity', '-Infinity')
                           THEN TRY_CAST(json_extract_string(txt, '$.humidity') AS DOUBLE) END END AS humidity,
    CASE WHEN ok THEN CASE WHEN json_type(txt, '$.co2') IN ('BIGINT', 'UBIGINT')
                           THEN TRY_CAST(json_extract_string(txt, '$.co2') AS INTEGER) END END AS co2,
    CASE WHEN ok THEN CASE WHEN json_type(txt, '$.kafka_timestamp') = 'VARCHAR' THEN json_extract_string(txt, '$.kafka_timestamp') END END AS kts_t
  FROM obj
), typed AS (
  SELECT "partition", "offset", envelope_ts, sensor_id,
    CASE WHEN regexp_full_match(ts_t, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(ts_t, '(Z|[+-]\d{2}:\d{2})$') THEN ts_t ELSE ts_t || 'Z' END AS TIMESTAMPTZ) END AS "timestamp",
    temperature, humidity, co2,
    CASE WHEN regexp_full_match(kts_t, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(kts_t, '(Z|[+-]\d{2}:\d{2})$') THEN kts_t ELSE kts_t || 'Z' END AS TIMESTAMPTZ) END AS kafka_timestamp
  FROM m
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, "timestamp" ORDER BY envelope_ts, "partition", "offset") AS rn
    FROM typed
  ) WHERE rn = 1
), f AS (
  SELECT sensor_id, "timestamp",
    last_value(temperature IGNORE NULLS) OVER w AS temperature,
    last_value(humidity IGNORE NULLS) OVER w AS humidity,
    last_value(co2 IGNORE NULLS) OVER w AS co2
  FROM d
  WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp" ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
  SELECT *,
    round(abs(temperature - lag(temperature) OVER w), 2) AS temp_delta,
    round(abs(humidity - lag(humidity) OVER w), 2) AS humid_delta,
    CAST(abs(co2 - lag(co2) OVER w) AS INTEGER) AS co2_delta
  FROM f
  WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp" ASC NULLS FIRST)
), h AS (
  SELECT *, temp_delta > 3 AS temp_anomaly, humid_delta > 4 AS humid_anomaly, co2_delta > 100 AS co2_anomaly FROM g
), k AS (
  SELECT *, temp_anomaly OR humid_anomaly OR co2_anomaly AS anomaly, TIMESTAMP '2026-09-01 00:00:00' AS ingest_ts FROM h
)
SELECT '{' || array_to_string(list_filter([
      CASE WHEN "sensor_id" IS NOT NULL THEN '"sensor_id":' || CAST("sensor_id" AS VARCHAR) END,
      CASE WHEN "timestamp" IS NOT NULL THEN '"timestamp":' || '"' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z"' END,
      CASE WHEN "temperature" IS NOT NULL THEN '"temperature":' || CASE WHEN isnan("temperature") THEN '"NaN"' WHEN "temperature" = 'infinity'::DOUBLE THEN '"Infinity"' WHEN "temperature" = '-infinity'::DOUBLE THEN '"-Infinity"' ELSE CAST("temperature" AS VARCHAR) END END,
      CASE WHEN "humidity" IS NOT NULL THEN '"humidity":' || CASE WHEN isnan("humidity") THEN '"NaN"' WHEN "humidity" = 'infinity'::DOUBLE THEN '"Infinity"' WHEN "humidity" = '-infinity'::DOUBLE THEN '"-Infinity"' ELSE CAST("humidity" AS VARCHAR) END END,
      CASE WHEN "co2" IS NOT NULL THEN '"co2":' || CAST("co2" AS VARCHAR) END,
      CASE WHEN "temp_delta" IS NOT NULL THEN '"temp_delta":' || CASE WHEN isnan("temp_delta") THEN '"NaN"' WHEN "temp_delta" = 'infinity'::DOUBLE THEN '"Infinity"' WHEN "temp_delta" = '-infinity'::DOUBLE THEN '"-Infinity"' ELSE CAST("temp_delta" AS VARCHAR) END END,
      CASE WHEN "humid_delta" IS NOT NULL THEN '"humid_delta":' || CASE WHEN isnan("humid_delta") THEN '"NaN"' WHEN "humid_delta" = 'infinity'::DOUBLE THEN '"Infinity"' WHEN "humid_delta" = '-infinity'::DOUBLE THEN '"-Infinity"' ELSE CAST("humid_delta" AS VARCHAR) END END,
      CASE WHEN "co2_delta" IS NOT NULL THEN '"co2_delta":' || CAST("co2_delta" AS VARCHAR) END,
      CASE WHEN "temp_anomaly" IS NOT NULL THEN '"temp_anomaly":' || CAST("temp_anomaly" AS VARCHAR) END,
      CASE WHEN "humid_anomaly" IS NOT NULL THEN '"humid_anomaly":' || CAST("humid_anomaly" AS VARCHAR) END,
      CASE WHEN "co2_anomaly" IS NOT NULL THEN '"co2_anomaly":' || CAST("co2_anomaly" AS VARCHAR) END,
      CASE WHEN "anomaly" IS NOT NULL THEN '"anomaly":' || CAST("anomaly" AS VARCHAR) END,
      CASE WHEN "ingest_ts" IS NOT NULL THEN '"ingest_ts":' || '"' || strftime("ingest_ts", '%Y-%m-%dT%H:%M:%S.%g') || 'Z"' END], lambda x: x IS NOT NULL), ',') || '}' AS value
FROM k
