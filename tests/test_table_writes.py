"""Writes that must not touch what other batches stored, and strict decoding."""

import base64

import pytest
from helpers import bus_frame, envelope
from pyspark.sql import functions as F

from tidewatch.functions.exact import exact_mean_parts, exact_sum_parts, finish_mean, finish_sum
from tidewatch.operators.events import decode
from tidewatch.sources.archive import read_bus_messages
from tidewatch.streaming import queries


@pytest.fixture(scope="module")
def delivered(spark, small_tables, tmp_path_factory):
    """The small archive as three files, which a stream takes one at a time."""
    folder = str(tmp_path_factory.mktemp("delivered"))
    read_bus_messages(spark, small_tables).repartition(3).write.mode("append").parquet(folder)
    return folder


def drain(start, spark, source, store, *args):
    start(spark, source, store, f"{store.location}/checkpoint", *args,
          trigger={"availableNow": True}, max_files_per_trigger=1).awaitTermination()


def test_only_one_whole_json_object_decodes(spark):
    bodies = ['{"a":1}', '{"a":[{"b":1}]} \n', '{"a":1} {"b":2}', '{"a":1} junk}', '{"a":1}],[{"b":2}']
    rows = decode(bus_frame(spark, [envelope(None, str(i), raw=b) for i, b in enumerate(bodies)])).collect()
    assert [r.message_id for r in sorted(rows, key=lambda r: r.message_id) if r.event is not None] == ["0", "1"]


def test_base64_with_a_final_newline_is_refused(spark):
    data = base64.b64encode(b'{"a":"12"}').decode() + "\n"
    row = decode(bus_frame(spark, [("1", "", data, None)])).first()
    assert row.event is None


def test_sums_and_means_keep_all_digits(spark):
    frame = spark.createDataFrame([(1.00499999999999,)], "x double")
    total = frame.agg(*exact_sum_parts(F.col("x"), "s"), *exact_mean_parts(F.col("x"), "m"))
    assert total.select(finish_sum("s", 2), finish_mean("m", 2)).first()[:] == (1.0, 1.0)
