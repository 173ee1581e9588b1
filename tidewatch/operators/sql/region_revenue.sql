-- Per-region payments of the last hour: count, exact revenue, mean and decline rate,
-- each rounded half away from zero from the exact decimal value.
WITH recent AS (
    SELECT region, amount_usd, status,
           CAST(CAST(amount_usd AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS units
    FROM processed_events
    WHERE event_type = 'transaction'
      AND event_time > TIMESTAMPTZ '2026-03-15 08:30:00+00'
), grouped AS (
    SELECT region,
           count(*) AS total_txns,
           sum(CAST(amount_usd AS DECIMAL(28,10))) AS revenue,
           sum(units) AS u, count(amount_usd) AS n,
           count(*) FILTER (WHERE status = 'declined') AS declines
    FROM recent GROUP BY region
)
SELECT region,
       CAST(total_txns AS BIGINT) AS total_txns,
       CAST(round(revenue, 2) AS DOUBLE) AS revenue_usd,
       CASE WHEN n > 0 THEN sign(u) * ((2 * abs(u) * 100 + n * 10000000000) // (2 * n * 10000000000)) / 100.0 END AS avg_txn_usd,
       CAST(declines AS BIGINT) AS declines,
       ((2 * declines * 10000 + total_txns) // (2 * total_txns)) / 100.0 AS decline_rate_pct
FROM grouped
ORDER BY revenue_usd DESC NULLS LAST
