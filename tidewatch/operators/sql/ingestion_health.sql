-- Last hour of ingestion per UTC minute and event type, newest minute first.
SELECT timezone('UTC', date_trunc('minute', ingested_at AT TIME ZONE 'UTC')) AS minute,
       event_type,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE is_valid = false) AS BIGINT) AS invalid
FROM raw_events
WHERE ingested_at > TIMESTAMPTZ '2026-03-15 08:30:00+00'
GROUP BY 1, 2
ORDER BY minute DESC, event_type ASC
