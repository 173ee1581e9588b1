-- CRITICAL anomalies dated on the UTC day of the report clock, newest first.
SELECT "timestamp", event_type, entity_id, anomaly_type, severity, description, raw_value, threshold
FROM anomalies
WHERE severity = 'CRITICAL'
  AND CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-15'
ORDER BY "timestamp" DESC, event_type ASC NULLS FIRST, entity_id ASC NULLS FIRST,
         anomaly_type ASC NULLS FIRST, severity ASC NULLS FIRST, description ASC NULLS FIRST,
         raw_value ASC NULLS FIRST, threshold ASC NULLS FIRST, region ASC NULLS FIRST
