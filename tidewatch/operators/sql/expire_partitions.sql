-- Rows per table and UTC day that the 90-day retention keeps (days from 2025-12-15 on).
WITH days AS (
    SELECT 'raw_events' AS table_name, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM raw_events
    UNION ALL
    SELECT 'processed_events', CAST(event_time AT TIME ZONE 'UTC' AS DATE) FROM processed_events
    UNION ALL
    SELECT 'anomalies', CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) FROM anomalies
    UNION ALL
    SELECT 'hourly_aggregates', CAST(window_start AT TIME ZONE 'UTC' AS DATE) FROM hourly_aggregates
)
SELECT table_name, day, CAST(count(*) AS BIGINT) AS "rows"
FROM days
WHERE day >= DATE '2025-12-15'
GROUP BY table_name, day
