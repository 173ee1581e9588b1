-- Audited events of the two-hour dashboard lookback: per type, invalid and total.
SELECT CAST(count(*) FILTER (WHERE event_type = 'iot_reading') AS BIGINT) AS iot_events,
       CAST(count(*) FILTER (WHERE event_type = 'app_log') AS BIGINT) AS log_events,
       CAST(count(*) FILTER (WHERE event_type = 'transaction') AS BIGINT) AS txn_events,
       CAST(count(*) FILTER (WHERE is_valid = false) AS BIGINT) AS invalid_events,
       CAST(count(*) AS BIGINT) AS total_events
FROM raw_events
WHERE ingested_at >= TIMESTAMPTZ '2026-03-15 07:30:00+00'
