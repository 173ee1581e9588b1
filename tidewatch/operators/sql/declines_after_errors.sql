-- Declined payments with errors of the same user in the ten minutes up to them.
WITH payments AS (
    SELECT row_number() OVER () AS id, * FROM processed_events
    WHERE event_type = 'transaction' AND status = 'declined' AND user_id <> ''
), errors AS (
    SELECT user_id, event_time, service FROM processed_events WHERE event_type = 'app_log' AND log_level = 'ERROR'
), met AS (
    SELECT p.id, p.transaction_id, p.user_id, p.amount_usd, p.event_time AS declined_at, e.event_time AS last_error_at, e.service,
           count(*) OVER (PARTITION BY p.id) AS errors,
           row_number() OVER (PARTITION BY p.id ORDER BY e.event_time DESC, e.service DESC NULLS LAST) AS rn
    FROM payments p JOIN errors e
      ON e.user_id = p.user_id AND e.event_time BETWEEN p.event_time - INTERVAL 10 MINUTE AND p.event_time
)
SELECT transaction_id, user_id, amount_usd, declined_at, errors, last_error_at, service FROM met WHERE rn = 1
