-- Anomalies of the last 24 hours by UTC hour of day, event type and anomaly type.
SELECT CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       event_type, anomaly_type, CAST(count(*) AS BIGINT) AS "count"
FROM anomalies
WHERE "timestamp" > TIMESTAMPTZ '2026-03-14 09:30:00+00'
GROUP BY 1, 2, 3
ORDER BY hour_of_day ASC, "count" DESC
