-- Newest version of every rollup key: latest computed_at, then larger counts and measures.
SELECT event_type, window_start, region, entity_id, event_count, avg_temperature_c,
       min_temperature_c, max_temperature_c, avg_humidity_pct, avg_pressure_hpa, error_count,
       avg_latency_ms, total_amount_usd, txn_count, computed_at
FROM (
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
