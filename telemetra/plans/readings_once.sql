-- The distinct readings of the validated topic, from the view typed_cleaned_readings.
SELECT DISTINCT sensor_id, "timestamp" FROM typed_cleaned_readings
