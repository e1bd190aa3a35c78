-- Messages, redeliveries and delay percentiles per hour, from the view typed_cleaned_readings.
WITH m AS (
  SELECT c."timestamp" AS placed, t."timestamp" AS event_at, t.kafka_timestamp AS arrived,
    c.value IS NOT NULL AND row_number() OVER (PARTITION BY c.value ORDER BY c."timestamp", c."partition", c."offset") > 1 AS again
  FROM cleaned_messages c JOIN typed_cleaned_readings t ON c."partition" = t."partition" AND c."offset" = t."offset"
), d AS (
  SELECT date_trunc('hour', placed AT TIME ZONE 'UTC') AS "hour", again,
    CASE WHEN NOT again THEN CAST(floor((epoch_us(arrived) - epoch_us(event_at)) / 1000) AS BIGINT) END AS arrival,
    CASE WHEN NOT again THEN CAST(floor((epoch_us(placed) - epoch_us(arrived)) / 1000) AS BIGINT) END AS processing
  FROM m
)
SELECT "hour", count(*) AS messages, count(*) FILTER (again) AS redelivered,
  quantile_disc(arrival, 0.5) AS arrival_p50_ms, quantile_disc(arrival, 0.99) AS arrival_p99_ms,
  quantile_disc(processing, 0.5) AS processing_p50_ms, quantile_disc(processing, 0.99) AS processing_p99_ms
FROM d GROUP BY "hour"
