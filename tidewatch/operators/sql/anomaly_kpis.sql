-- Anomalies of the two-hour dashboard lookback: total and HIGH-or-worse.
SELECT CAST(count(*) AS BIGINT) AS total_anomalies,
       CAST(count(*) FILTER (WHERE severity IN ('HIGH', 'CRITICAL')) AS BIGINT) AS high_anomalies
FROM anomalies
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 07:30:00+00'
