-- Devices whose readings of the last 30 minutes left [-10, 50] degrees, hottest first.
SELECT device_id,
       min(temperature_c) AS min_temp,
       max(temperature_c) AS max_temp,
       CAST(sum(CAST(temperature_c AS DECIMAL(28,10))) / count(temperature_c) AS DOUBLE) AS avg_temp,
       CAST(count(*) AS BIGINT) AS readings
FROM processed_events
WHERE event_type = 'iot_reading' AND event_time > TIMESTAMPTZ '2026-03-15 09:00:00+00'
GROUP BY device_id
HAVING max(temperature_c) > 50 OR min(temperature_c) < -10
ORDER BY max_temp DESC NULLS LAST
