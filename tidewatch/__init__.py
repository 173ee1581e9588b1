"""tidewatch: a Spark-native monitoring engine for sensor, log and payment events.

Bus messages are decoded, validated and flattened into day-partitioned tables,
checked against anomaly rules, rolled up per minute and summarised in
dashboard reports, with the same DataFrame transforms in batch and in
Structured Streaming.
"""

__version__ = "0.1.0"
