"""A quality score from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, from pieces of good and of bad labelled
documents. A text is compressed piece by piece with either; the difference of
the compressed sizes per byte says which kind it is like, and labelled
documents that aren't in the dictionaries turn it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.calibration import Calibration, fit_calibration
from tidewatch.llm.common import checkpointed, text_or_empty

PIECE = 512


def _pieces(text: str) -> Iterator[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return (data[i:i + PIECE] for i in range(0, len(data), PIECE))


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A trained dictionary; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _differences(
    good: zstandard.ZstdCompressionDict, bad: zstandard.ZstdCompressionDict, calibration: Calibration | None = None
) -> Column:
    """Compressed bytes with the bad dictionary less those with the good one, per byte of text; 0 for an empty text.

    With a calibration, the probability it makes of that.
    """
    good_data, bad_data = ((d.as_bytes(), zstandard.DICT_TYPE_AUTO) for d in (good, bad))

    @F.pandas_udf("double")
    def difference(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with_good, with_bad = (
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(data, dict_type=kind))
            for data, kind in (good_data, bad_data)
        )

        def of(text: str) -> float:
            total = gain = 0
            for piece in _pieces(text):
                total += len(piece)
                gain += len(with_bad.compress(piece)) - len(with_good.compress(piece))
            return gain / total if total else 0.0

        for batch in texts:
            found = np.array([of(t) for t in batch], dtype=float)
            yield pd.Series(calibration(found) if calibration else found)

    return difference(text_or_empty())


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration; ``score`` gives the probability that a text is good."""

    good: zstandard.ZstdCompressionDict
    bad: zstandard.ZstdCompressionDict
    calibration: Calibration

    def score(self) -> Column:
        """The score of the ``text`` column, computed over the whole text; a null text is an empty one."""
        return _differences(self.good, self.bad, self.calibration)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, max_pieces: int = 10_000, dictionary_bytes: int = 32_768
) -> QualityModel:
    """Learn from the ``docs`` (doc_id, text) that ``labels`` marks (doc_id, quality: 1 good, 0 bad; others are ignored).

    At most ``max_documents`` labels count, the first by a hash of doc_id. Half
    of their documents give the dictionaries up to ``max_pieces`` pieces of text
    a class; the other half calibrates the score. Reruns agree. Where a class
    has no examples, every text gets the same score.
    """
    order = F.xxhash64(F.lit("quality"), F.col("doc_id"))
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    chosen = checkpointed(chosen.dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(max_documents))
    known = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("half", F.pmod(order, F.lit(2))))
    pieces = known.where("half = 0").select(
        "quality", F.explode(F.regexp_extract_all(text_or_empty(), F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("piece")
    )
    samples = {
        label: [r.piece.encode("utf-8", "surrogatepass") for r in pieces.where(F.col("quality") == label)
                .orderBy(F.xxhash64("piece"), "piece").limit(max_pieces).select("piece").collect()]
        for label in (1, 0)
    }
    good, bad = (_dictionary(samples[label] or [b"\n"], dictionary_bytes) for label in (1, 0))
    checked = known.where("half = 1").select(_differences(good, bad).alias("x"), "quality").toPandas()
    if not samples[1] or not samples[0]:
        checked["x"] = 0.0
    return QualityModel(good, bad, fit_calibration(checked["x"].to_numpy(), np.asarray(checked["quality"])))
