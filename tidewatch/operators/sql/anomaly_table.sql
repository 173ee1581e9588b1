-- First 50 rows of the anomaly timeline, six columns.
SELECT "timestamp", severity, event_type, entity_id, anomaly_type, description
FROM anomalies
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 07:30:00+00' AND severity IN ('HIGH', 'CRITICAL')
ORDER BY "timestamp" DESC, event_type ASC NULLS FIRST, entity_id ASC NULLS FIRST,
         anomaly_type ASC NULLS FIRST, severity ASC NULLS FIRST, description ASC NULLS FIRST,
         raw_value ASC NULLS FIRST, threshold ASC NULLS FIRST, region ASC NULLS FIRST
LIMIT 50
