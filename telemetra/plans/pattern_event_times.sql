-- Each raw message's event time read with the two fixed patterns (fraction, then whole seconds), as UTC.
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
)
SELECT "partition", "offset",
  CASE WHEN regexp_full_match(ts_t, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
       THEN TRY_CAST(ts_t || 'Z' AS TIMESTAMPTZ) END AS "timestamp"
FROM f
