"""From raw documents to a training mix, one stage after the other.

Each stage takes a session, the documents its predecessor kept and the folder
of the tables, and returns the documents that go on. ``run`` writes every
stage's result as Parquet to the shared folder and reads it again, so that a
lost executor costs no more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import decontamination, line_dedup, mixing, queries, simhash
from tidewatch.sources.archive import table_path
from tidewatch.sources.tables import new_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier gives a fair chance of being good."""
    score = queries.quality_model(spark, docs, tables_dir).score()
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), score.alias("score"))
    return scored.where(F.col("score") >= queries.LEAST_SCORE).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc")
    kept = line_dedup.without_repeated_lines(docs.select("doc_id", "text", whole), min_chars=10)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle_words=4, distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, numbered in ``copy``."""
    return mixing.SourceMix(docs, queries.SOURCE_WEIGHTS, preference=queries.length_preference()).documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the documents in ``tables_dir``."""
    work = new_workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
