-- Each raw message's five reading members as text, with its position and broker time.
WITH env AS (
  SELECT "partition", "offset", "timestamp" AS kafka_timestamp,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM raw_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS ok FROM env
), f AS (
  SELECT "partition", "offset", kafka_timestamp,
    CASE WHEN ok THEN json_extract_string(txt, '$.sensor_id') END AS id_t,
    CASE WHEN ok THEN json_extract_string(txt, '$.timestamp') END AS ts_t,
    CASE WHEN ok THEN json_extract_string(txt, '$.temperature') END AS te_t,
    CASE WHEN ok THEN json_extract_string(txt, '$.humidity') END AS hu_t,
    CASE WHEN ok THEN json_extract_string(txt, '$.co2') END AS co_t
  FROM obj
)
SELECT "partition", "offset", kafka_timestamp, id_t AS sensor_id, ts_t AS "timestamp", te_t AS temperature, hu_t AS humidity, co_t AS co2 FROM f
