-- Stored latest rollup counts against counts recomputed from processed events, per key.
WITH latest AS (
    SELECT event_type, window_start, region, entity_id, event_count FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_type, window_start, region, entity_id
            ORDER BY computed_at DESC NULLS LAST, event_count DESC NULLS LAST,
                     avg_temperature_c DESC NULLS LAST, min_temperature_c DESC NULLS LAST,
                     max_temperature_c DESC NULLS LAST, avg_humidity_pct DESC NULLS LAST,
                     avg_pressure_hpa DESC NULLS LAST, error_count DESC NULLS LAST,
                     avg_latency_ms DESC NULLS LAST, total_amount_usd DESC NULLS LAST,
                     txn_count DESC NULLS LAST) AS rn
        FROM hourly_aggregates
    ) WHERE rn = 1
), fresh AS (
    SELECT event_type,
           timezone('UTC', date_trunc('minute', event_time AT TIME ZONE 'UTC')) AS window_start,
           region,
           CASE event_type WHEN 'iot_reading' THEN device_id WHEN 'app_log' THEN service
                           ELSE payment_method END AS entity_id,
           count(*) AS event_count
    FROM processed_events
    WHERE event_type IN ('iot_reading', 'app_log', 'transaction')
    GROUP BY 1, 2, 3, 4
)
SELECT coalesce(s.event_type, f.event_type) AS event_type,
       coalesce(s.window_start, f.window_start) AS window_start,
       CASE WHEN s.event_type IS NOT NULL THEN s.region ELSE f.region END AS region,
       CASE WHEN s.event_type IS NOT NULL THEN s.entity_id ELSE f.entity_id END AS entity_id,
       CAST(s.event_count AS BIGINT) AS stored_event_count,
       CAST(f.event_count AS BIGINT) AS recomputed_event_count
FROM latest s
FULL OUTER JOIN fresh f
  ON s.event_type = f.event_type AND s.window_start = f.window_start
 AND s.region IS NOT DISTINCT FROM f.region AND s.entity_id IS NOT DISTINCT FROM f.entity_id
WHERE s.event_count IS DISTINCT FROM f.event_count
