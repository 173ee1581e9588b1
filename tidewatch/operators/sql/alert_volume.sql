-- HIGH and CRITICAL anomalies of the last day per hour, type and entity.
SELECT make_timestamptz(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour, event_type, entity_id,
       count(*) FILTER (severity = 'HIGH') AS high, count(*) FILTER (severity = 'CRITICAL') AS critical, count(*) AS alerts
FROM anomalies
WHERE severity IN ('HIGH', 'CRITICAL') AND "timestamp" > TIMESTAMPTZ '2026-03-14 09:30:00+00'
GROUP BY ALL
