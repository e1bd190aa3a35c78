-- Each raw message's payload as UTF-8 text and its broker time.
SELECT "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS json, "timestamp" AS kafka_timestamp
FROM raw_messages
