-- Each validated-topic message's five rule results in rule order, NULL where a rule does not fire.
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
)
SELECT "partition", "offset", [CASE WHEN temperature > 26 THEN 'temperature too high' END,
          CASE WHEN temperature < 17 THEN 'temperature too low' END,
          CASE WHEN co2 > 1500 THEN 'co2 level too high' END,
          CASE WHEN humidity < 40 THEN 'humidity too low' END,
          CASE WHEN humidity > 60 THEN 'humidity too high' END] AS alert_reasons
FROM typed
