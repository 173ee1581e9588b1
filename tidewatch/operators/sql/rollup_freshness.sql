-- Newest rollup minute against newest event per type, neither after the report time.
WITH r AS (
    SELECT event_type, max(window_start) AS newest_rollup FROM hourly_aggregates
    WHERE window_start <= TIMESTAMPTZ '2026-03-15 09:30:00+00' GROUP BY 1
), e AS (
    SELECT event_type, max(event_time) AS newest_event FROM processed_events
    WHERE event_time <= TIMESTAMPTZ '2026-03-15 09:30:00+00' GROUP BY 1
)
SELECT event_type, newest_rollup, newest_event,
       CAST(trunc((epoch_us(newest_event) // 60000000 * 60000000 - epoch_us(newest_rollup)) / 60000000) AS BIGINT) AS lag_minutes
FROM r FULL JOIN e USING (event_type)
