-- Valid audit rows against stored processed rows per UTC ingestion day and type.
WITH sides AS (
    SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_day, event_type, 1 AS a, 0 AS p
    FROM raw_events WHERE is_valid = true
    UNION ALL
    SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE), event_type, 0, 1 FROM processed_events
)
SELECT ingest_day, event_type,
       CAST(sum(a) AS BIGINT) AS audited_valid,
       CAST(sum(p) AS BIGINT) AS processed,
       CAST(sum(a) - sum(p) AS BIGINT) AS difference
FROM sides GROUP BY ingest_day, event_type
