-- Per-device minute series of mean temperature and humidity over the two-hour lookback.
WITH latest AS (
    SELECT * FROM (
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
)
SELECT window_start, entity_id AS device_id, avg_temperature_c, avg_humidity_pct, event_count
FROM latest
WHERE event_type = 'iot_reading' AND window_start >= TIMESTAMPTZ '2026-03-15 07:30:00+00'
ORDER BY window_start
