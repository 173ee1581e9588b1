"""Exact duplicates found by a stream that keeps every text's digest.

The documents stream through a keyed state that never expires and lives on
the executors' disks (RocksDB), with its changelog in the shared checkpoint
folder. Per digest it holds the smallest doc_id, the file that document's
text is in, and the number of rows. Documents whose digest was met before are
compared with that text in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import broadcast_if_small, checkpointed, text_or_empty
from tidewatch.sources.tables import new_workspace

STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition has a store of its own, which would reserve several MB of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def same_text() -> Column:
    """A text with each run of ASCII white space turned into one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _place() -> Column:
    """Where a document's text is found: its id and file, ordered by id with null last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_metadata.file_path").alias("file")).alias("place")


def update_groups(arriving: DataFrame, checkpoint: str, out: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Run all that has arrived in a stream of documents through the state; append the changed groups to ``out``.

    A later call with the same folders goes on where the last one ended. A
    batch that is run again writes its own part anew, so nothing counts twice.
    """
    spark = arriving.sparkSession
    groups = arriving.select(digest(same_text()).alias("digest"), _place()).groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("group_size"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    before = {k: spark.conf.get(k, None) for k in STATE}
    try:
        for k, v in STATE.items():
            spark.conf.set(k, v)
        query = (
            groups.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def latest_groups(spark: SparkSession, out: str) -> DataFrame:
    """The newest state of each digest: ``first`` (the place of its first document) and group_size."""
    changes = spark.read.schema("digest string, first struct<unnamed:boolean,doc_id:long,file:string>, group_size long, batch long").parquet(out)
    newest = changes.groupBy("digest").agg(F.max_by(F.struct("first", "group_size"), "batch").alias("now"))
    return newest.select("digest", "now.*")


def _clashes(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Digests that stand for more than one text: each hit is compared in full with the text at its group's first place."""
    hits = checkpointed(members.where("group_size > 1").select("place", "digest", "first").distinct())
    texts = docs.select(_place(), "text").join(broadcast_if_small(hits), "place").select("digest", "place", "first", same_text().alias("text"))
    firsts = texts.where("place = first").groupBy("digest").agg(F.first("text").alias("first_text"))
    return checkpointed(texts.join(firsts, "digest").where("text <> first_text").select("digest").distinct())


def exact_duplicates(
    spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000
) -> DataFrame:
    """One row per document of the Parquet data at ``path``, repeated ones included.

    Columns: doc_id, ``digest`` of the text with white space folded, keep_id
    (the smallest doc_id with an equal text) and group_size. A null text is an
    empty one. Each row counts in group_size, also where rows repeat a doc_id;
    a null doc_id is a group's keep_id only if the group has no other.
    """
    work = new_workspace(spark, "exact-dedup")
    docs = spark.read.parquet(path)
    schema = docs.select("doc_id", "text").schema
    # A stream reads folders and patterns; this pattern fits a single file as well as a folder of them.
    pattern = path.rstrip("/")[:-1] + "[" + path.rstrip("/")[-1] + "]"
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    update_groups(arriving, f"{work}/state", f"{work}/groups", digest)

    members = checkpointed(
        docs.select(_place(), digest(same_text()).alias("digest")).join(latest_groups(spark, f"{work}/groups"), "digest")
    )
    clashes = _clashes(docs, members)
    found = members.select("place.doc_id", "digest", F.col("first.doc_id").alias("keep_id"), "group_size")
    if clashes.isEmpty():
        return found
    mixed = docs.select("doc_id", same_text().alias("text")).withColumn("digest", digest(F.col("text"))).join(clashes, "digest")
    by_text = mixed.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    apart = mixed.join(by_text, ["digest", "text"]).select("doc_id", "digest", "keep_id", "group_size")
    return found.join(clashes, "digest", "left_anti").select(apart.columns).unionByName(apart)
