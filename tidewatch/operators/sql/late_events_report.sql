-- Late and future-dated processed events per UTC event day and type.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_day,
       event_type,
       CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 120000000) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE event_time > ingested_at) AS BIGINT) AS future_rows,
       CAST(max(trunc((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM processed_events
GROUP BY 1, 2
