-- Each threshold alert of the validated topic as one wire-format message.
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
), a AS (
  SELECT "partition", "offset", sensor_id, "timestamp", temperature, humidity, co2, kafka_timestamp, r.reason AS alert_reason
  FROM typed, (VALUES (1, 'temperature too high'), (2, 'temperature too low'), (3, 'co2 level too high'),
                    (4, 'humidity too low'), (5, 'humidity too high')) AS r(rule, reason)
WHERE (r.rule = 1 AND temperature > 26) OR (r.rule = 2 AND temperature < 17) OR (r.rule = 3 AND co2 > 1500)
   OR (r.rule = 4 AND humidity < 40) OR (r.rule = 5 AND humidity > 60)
)
SELECT "partition", "offset", alert_reason, '{' || array_to_string(list_filter([
      CASE WHEN "sensor_id" IS NOT NULL THEN '"sensor_id":' || CAST("sensor_id" AS VARCHAR) END,
      CASE WHEN "timestamp" IS NOT NULL THEN '"timestamp":' || '"' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z"' END,
      CASE WHEN "temperature" IS NOT NULL THEN '"temperature":' || CASE WHEN isnan("temperature") THEN '"NaN"' WHEN "temperature" = 'infinity'::DOUBLE THEN '"Infinity"' WHEN "temperature" = '-infinity'::DOUBLE THEN '"-Infinity"' ELSE CAST("temperature" AS VARCHAR) END END,
      CASE WHEN "humidity" IS NOT NULL THEN '"humidity":' || CASE WHEN isnan("humidity") THEN '"NaN"' WHEN "humidity" = 'infinity'::DOUBLE THEN '"Infinity"' WHEN "humidity" = '-infinity'::DOUBLE THEN '"-Infinity"' ELSE CAST("humidity" AS VARCHAR) END END,
      CASE WHEN "co2" IS NOT NULL THEN '"co2":' || CAST("co2" AS VARCHAR) END,
      CASE WHEN "kafka_timestamp" IS NOT NULL THEN '"kafka_timestamp":' || '"' || strftime("kafka_timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z"' END,
      CASE WHEN "alert_reason" IS NOT NULL THEN '"alert_reason":' || '"' || "alert_reason" || '"' END], lambda x: x IS NOT NULL), ',') || '}' AS value
FROM a
