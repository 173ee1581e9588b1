-- Last reading of each device up to the report time, and whole seconds since.
SELECT device_id, event_time AS last_seen, region, temperature_c, humidity_pct, pressure_hpa, battery_pct,
       (epoch_us(TIMESTAMPTZ '2026-03-15 09:30:00+00') - epoch_us(event_time)) // 1000000 AS silent_seconds
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY device_id
        ORDER BY event_time DESC, ingested_at DESC, temperature_c DESC NULLS LAST, humidity_pct DESC NULLS LAST,
                 pressure_hpa DESC NULLS LAST, battery_pct DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM processed_events
    WHERE event_type = 'iot_reading' AND event_time <= TIMESTAMPTZ '2026-03-15 09:30:00+00'
) WHERE rn = 1
