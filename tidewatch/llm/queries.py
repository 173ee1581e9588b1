"""The corpus operators over the tables of a folder, with production parameters.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``, and covers
whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (
    decontamination,
    exact_dedup,
    fill_in_middle,
    html_text,
    lexical_search,
    line_dedup,
    mixing,
    passage_dedup,
    quality,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)
from tidewatch.llm.common import text_or_empty
from tidewatch.sources.archive import table_path

SOURCE_WEIGHTS = (3, 1, 2)
# From this score on a document counts as toxic, or as good.
LEAST_SCORE = 0.3
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def length_preference() -> Column:
    """The odds of being sampled for the mix: a text of ten times the length has one part more."""
    return F.log10(F.length(text_or_empty()) + F.lit(10))


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.SourceMix(_read(spark, tables_dir, "documents"), SOURCE_WEIGHTS, preference=length_preference()).plan().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=4, distance=4)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the host and path rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_read(spark, tables_dir, "pages"), rules)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document each one repeats, white space aside."""
    found = exact_dedup.exact_duplicates(spark, table_path(tables_dir, "documents"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the documents without the lines that earlier documents hold."""
    kept = line_dedup.without_repeated_lines(_read(spark, tables_dir, "documents"), min_chars=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _held_out(share: int, remainder: int) -> Column:
    """Whether a document is kept from learning: one in ``share``, told by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == remainder


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from three quarters of the labels."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _held_out(4, 2)
    scored = toxicity.score_toxicity(docs, _read(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"), "evidence")


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """The quality classifier learned from four fifths of the labels of ``docs``."""
    return quality.fit_quality(docs, _read(spark, tables_dir, "labels").where(~_held_out(5, 0)))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, learned from four fifths of the labels."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", _held_out(5, 0).alias("held_out"), quality_model(spark, docs, tables_dir).score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans of each document that look like credentials."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.find_secrets(_read(spark, tables_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passage and how alike they are."""
    return decontamination.contaminated(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_text(_read(spark, tables_dir, "pages"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold."""
    found = passage_dedup.without_repeated_passages(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.ranked_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def reordered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the documents with their middle last, and of the texts restored from them."""
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    made = fill_in_middle.fill_in_middle(_read(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        sha256(F.col("output")).alias("output_sha256"), sha256(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
