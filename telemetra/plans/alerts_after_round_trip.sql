-- Threshold alerts of valid raw readings after the validated topic's round trip (times as UTC wall clock).
WITH t AS (
SELECT "partition", "offset", sensor_id,
  make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 1000) AT TIME ZONE 'UTC' AS "timestamp",
  temperature, humidity, co2,
  make_timestamp(epoch_us(kafka_timestamp) - epoch_us(kafka_timestamp) % 1000) AT TIME ZONE 'UTC' AS kafka_timestamp
FROM (
WITH env AS (
  SELECT "partition", "offset", "timestamp" AS kafka_timestamp,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM raw_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS ok FROM env
), f AS (
  SELECT "partition", "offset", kafka_timestamp,
    regexp_replace(CASE WHEN ok THEN json_extract_string(txt, '$.sensor_id') END, '^\s+|\s+$', '', 'g') AS id_t,
    CASE WHEN ok THEN json_extract_string(txt, '$.timestamp') END AS ts_t,
    regexp_replace(CASE WHEN ok THEN json_extract_string(txt, '$.temperature') END, '^\s+|\s+$', '', 'g') AS te_t,
    regexp_replace(CASE WHEN ok THEN json_extract_string(txt, '$.humidity') END, '^\s+|\s+$', '', 'g') AS hu_t,
    regexp_replace(CASE WHEN ok THEN json_extract_string(txt, '$.co2') END, '^\s+|\s+$', '', 'g') AS co_t
  FROM obj
), c AS (
  SELECT "partition", "offset", kafka_timestamp,
    CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS INTEGER) END AS sensor_id,
    CASE WHEN regexp_full_match(ts_t, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(ts_t, '(Z|[+-]\d{2}:\d{2})$') THEN ts_t ELSE ts_t || 'Z' END AS TIMESTAMPTZ) END AS "timestamp",
    CASE WHEN regexp_full_match(te_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(te_t), '[+-]?(nan|infinity)') THEN TRY_CAST(te_t AS DOUBLE) END AS temperature,
    CASE WHEN regexp_full_match(hu_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(hu_t), '[+-]?(nan|infinity)') THEN TRY_CAST(hu_t AS DOUBLE) END AS humidity,
    CASE WHEN regexp_full_match(co_t, '[+-]?[0-9]+') THEN TRY_CAST(co_t AS INTEGER) END AS co2
  FROM f
)
SELECT "partition", "offset", sensor_id, "timestamp", temperature, humidity, co2, kafka_timestamp,
  CASE WHEN sensor_id IS NULL THEN 'sensor_id_invalid'
       WHEN "timestamp" IS NULL THEN 'timestamp_invalid'
       WHEN NOT (temperature BETWEEN -10 AND 50) THEN 'temperature_out_of_range'
       WHEN NOT (humidity BETWEEN 0 AND 100) THEN 'humidity_out_of_range'
       WHEN NOT (co2 BETWEEN 350 AND 5000) THEN 'co2_out_of_range'
  END AS dlq_reason
FROM c
) WHERE dlq_reason IS NULL
)
SELECT sensor_id, CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS "timestamp",
       temperature, humidity, co2, CAST(kafka_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) AS kafka_timestamp, r.reason AS alert_reason
FROM t, (VALUES (1, 'temperature too high'), (2, 'temperature too low'), (3, 'co2 level too high'),
                    (4, 'humidity too low'), (5, 'humidity too high')) AS r(rule, reason)
WHERE (r.rule = 1 AND temperature > 26) OR (r.rule = 2 AND temperature < 17) OR (r.rule = 3 AND co2 > 1500)
   OR (r.rule = 4 AND humidity < 40) OR (r.rule = 5 AND humidity > 60)
