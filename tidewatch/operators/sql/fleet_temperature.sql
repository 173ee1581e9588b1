-- Fleet-wide per-minute temperature summary of the last six hours (unweighted mean of means).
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
),
rows6 AS (
    SELECT window_start, avg_temperature_c, min_temperature_c, max_temperature_c, event_count,
           CAST(CAST(avg_temperature_c AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS units
    FROM latest
    WHERE event_type = 'iot_reading' AND window_start > TIMESTAMPTZ '2026-03-15 03:30:00+00'
), grouped AS (
    SELECT window_start, sum(units) AS u, count(avg_temperature_c) AS n,
           min(min_temperature_c) AS mn, max(max_temperature_c) AS mx, sum(event_count) AS total
    FROM rows6 GROUP BY window_start
)
SELECT window_start,
       CASE WHEN n > 0 THEN sign(u) * ((2 * abs(u) * 100 + n * 10000000000) // (2 * n * 10000000000)) / 100.0 END AS fleet_avg_temp,
       CAST(round(CAST(mn AS DECIMAL(28,10)), 2) AS DOUBLE) AS fleet_min_temp,
       CAST(round(CAST(mx AS DECIMAL(28,10)), 2) AS DOUBLE) AS fleet_max_temp,
       CAST(total AS BIGINT) AS total_readings
FROM grouped
ORDER BY window_start
