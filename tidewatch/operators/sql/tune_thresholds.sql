-- Limits that leave a fortieth of a region's values outside on each side, beside today's.
WITH vals AS (
  SELECT region, 'temperature_c' AS measure, temperature_c AS x, -10.0 AS lo, 50.0 AS hi FROM processed_events WHERE event_type = 'iot_reading'
  UNION ALL SELECT region, 'humidity_pct', humidity_pct, 10, 95 FROM processed_events WHERE event_type = 'iot_reading'
  UNION ALL SELECT region, 'pressure_hpa', pressure_hpa, 980, 1050 FROM processed_events WHERE event_type = 'iot_reading'
  UNION ALL SELECT region, 'amount_usd', amount_usd, '-infinity'::DOUBLE, 2000 FROM processed_events WHERE event_type = 'transaction'
), sorted AS (
  SELECT region, measure, list_sort(list(x)) AS xs, count(*) AS n, count(*) FILTER (x < lo OR x > hi) AS current_anomalies
  FROM vals WHERE x IS NOT NULL GROUP BY ALL
), proposed AS (
  SELECT *, CASE WHEN measure <> 'amount_usd' THEN xs[1 + n // 40] END AS low, xs[n - n // 40] AS high FROM sorted
)
SELECT region, measure, n AS value_count, low AS proposed_low, high AS proposed_high, current_anomalies,
  len(list_filter(xs, lambda v: v > high OR (low IS NOT NULL AND v < low))) AS proposed_anomalies
FROM proposed
