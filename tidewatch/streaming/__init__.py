"""Structured Streaming queries: ingestion, anomaly detection, rollups and ingestion health.

They reuse the batch operators unchanged. Every query keeps its own
checkpoint; writes inside ``foreachBatch`` replace the partitions named after
the micro-batch id, so a batch replayed after a failure rewrites the same
files instead of adding rows.
"""
