-- One row of those that are equal in all but the ingestion time: the earliest.
SELECT event_type, event_time, min(ingested_at) AS ingested_at, pipeline_ver, region, device_id, temperature_c,
       humidity_pct, pressure_hpa, battery_pct, service, log_level, message, request_id, user_id, latency_ms,
       transaction_id, amount_usd, currency, merchant, payment_method, status
FROM processed_events GROUP BY ALL
