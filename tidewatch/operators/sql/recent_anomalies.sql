-- Newest 50 anomalies of the last hour, all columns, ties broken on every column.
SELECT event_type, entity_id, "timestamp", anomaly_type, severity, description, raw_value, threshold, region
FROM anomalies
WHERE "timestamp" > TIMESTAMPTZ '2026-03-15 08:30:00+00'
ORDER BY "timestamp" DESC, event_type ASC NULLS FIRST, entity_id ASC NULLS FIRST,
         anomaly_type ASC NULLS FIRST, severity ASC NULLS FIRST, description ASC NULLS FIRST,
         raw_value ASC NULLS FIRST, threshold ASC NULLS FIRST, region ASC NULLS FIRST
LIMIT 50
