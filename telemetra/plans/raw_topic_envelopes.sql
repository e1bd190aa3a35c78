-- Every raw message with its envelope unchanged.
SELECT "offset", "partition", topic, "key", value, "timestamp" FROM raw_messages
