"""Laws that tie the ingestion, detection and rollup outputs together."""

from pyspark.sql import functions as F

from tidewatch.operators import anomalies
from tidewatch.operators.events import decode, with_fields
from tidewatch.plans import jobs
from tidewatch.sources.archive import read_bus_messages

AS_OF = "2026-03-15T09:30:00+00:00"


def test_detection_by_rule_adds_up(spark, data_root):
    tables = f"{data_root}/odd"
    all_rules = jobs.detect_anomalies(spark, tables)
    parts = [jobs.detect_iot_thresholds(spark, tables), jobs.detect_error_logs(spark, tables),
             jobs.detect_transaction_rules(spark, tables)]
    by_type = {r.anomaly_type: r["count"] for r in all_rules.groupBy("anomaly_type").count().collect()}
    split = {}
    for part in parts:
        for r in part.groupBy("anomaly_type").count().collect():
            split[r.anomaly_type] = r["count"]
    assert by_type == split


def test_alerts_are_the_high_and_critical_anomalies(spark, small_tables):
    stored = jobs.publish_alerts(spark, small_tables)
    from tidewatch.sources.archive import read_table
    table = read_table(spark, small_tables, "anomalies")
    assert stored.count() == table.where(F.col("severity").isin("HIGH", "CRITICAL")).count()


def test_decoded_messages_match_envelopes(spark, data_root):
    tables = f"{data_root}/odd"
    decoded = jobs.decode_messages(spark, tables)
    (undecodable,) = [r.messages for r in jobs.rejection_reasons(spark, tables).collect()
                      if r.reason == "undecodable"]
    assert decoded.count() + undecodable == read_bus_messages(spark, tables).count()
    assert decoded.where("event_json is null").count() == 0
