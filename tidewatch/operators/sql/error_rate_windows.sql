-- Logs and errors of a service in the 60 seconds up to each instant with an ERROR log.
WITH counted AS (
    SELECT service, event_time, log_level,
           count(*) OVER w AS logs, count(*) FILTER (log_level = 'ERROR') OVER w AS errors
    FROM processed_events WHERE event_type = 'app_log'
    WINDOW w AS (PARTITION BY service ORDER BY event_time
                 RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW)
)
SELECT DISTINCT service, event_time, logs, errors, ((errors * 20000 + logs) // (2 * logs)) / 100.0 AS error_rate_pct
FROM counted WHERE log_level = 'ERROR'
