-- Large payments after at least three different small ones by the same user within a day.
WITH payments AS (
  SELECT DISTINCT user_id, transaction_id, event_time AS paid_at, amount_usd FROM processed_events
  WHERE event_type = 'transaction' AND user_id <> '' AND transaction_id <> '' AND amount_usd IS NOT NULL
)
SELECT l.user_id, l.transaction_id, l.paid_at, l.amount_usd, count(DISTINCT s.transaction_id) AS small_payments, min(s.paid_at) AS first_small_at
FROM payments l JOIN payments s
  ON s.user_id = l.user_id AND s.amount_usd <= 50 AND s.paid_at >= l.paid_at - INTERVAL 24 HOURS AND s.paid_at < l.paid_at
WHERE l.amount_usd > 2000
GROUP BY ALL HAVING small_payments >= 3
