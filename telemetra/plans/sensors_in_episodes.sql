-- Number of sensors in an alert episode at any time, from the view sensor_alert_episodes.
WITH edges AS (
  SELECT alert_reason, started_at AS moment FROM sensor_alert_episodes
  UNION SELECT alert_reason, resolved_at FROM sensor_alert_episodes WHERE resolved_at IS NOT NULL
), counted AS (
  SELECT e.alert_reason, e.moment,
    count(*) FILTER (WHERE s.started_at <= e.moment AND (s.resolved_at IS NULL OR s.resolved_at > e.moment)) AS sensors
  FROM edges e JOIN sensor_alert_episodes s ON s.alert_reason = e.alert_reason GROUP BY ALL
), turns AS (
  SELECT * FROM counted
  QUALIFY sensors IS DISTINCT FROM coalesce(lag(sensors) OVER (PARTITION BY alert_reason ORDER BY moment), 0)
), periods AS (
  SELECT alert_reason, moment AS from_at, lead(moment) OVER (PARTITION BY alert_reason ORDER BY moment) AS until_at, sensors FROM turns
)
SELECT * FROM periods WHERE sensors > 0
