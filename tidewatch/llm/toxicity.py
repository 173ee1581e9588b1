"""A toxicity score from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over terms that mark
the toxic examples: whole words and word beginnings. The examples lie in an
inverted index whose postings are cut into blocks with their highest weight.
A search visits blocks in the order of what they can score at most, and ends
when no block left can hold a nearer example, so the neighbours are exact.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.calibration import fit_calibration
from tidewatch.llm.common import checkpointed, text_or_empty

BLOCK = 64
START = 4  # letters of a word's beginning
PUNCTUATION = string.punctuation


def word_counts(text: str) -> Counter[str]:
    """Words of a text in lower case, without the punctuation around them."""
    counts: Counter[str] = Counter()
    for word, n in Counter(text.lower().split()).items():
        counts[word.strip(PUNCTUATION)] += n
    return counts


def distinct_terms(text: str) -> set[str]:
    """The words of a text and the beginnings of its longer words, marked with a star."""
    words = set(word_counts(text))
    return words | {w[:START] + "*" for w in words if len(w) > START}


def count_marks(text: str, vocabulary: dict[str, int]) -> list[int]:
    """Numbers of the terms of ``vocabulary`` in a text, each as often as it occurs."""
    found: list[int] = []
    for word, n in word_counts(text).items():
        if word in vocabulary:
            found += [vocabulary[word]] * n
        if len(word) > START and (start := word[:START] + "*") in vocabulary:
            found += [vocabulary[start]] * n
    return found


def marker_terms(examples: DataFrame) -> list[str]:
    """Terms that are more common in toxic ``examples`` (text, toxic) than chance explains, strongest first.

    A term counts by the log-likelihood ratio of its document counts. It must
    beat the best of as many random terms as there are, and most of the
    examples that hold it must be toxic.
    """

    @F.pandas_udf("array<string>")
    def all_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list(distinct_terms(t)) for t in texts])

    both = examples.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not both.n or not both.toxic or both.toxic == both.n:
        return []
    counts = checkpointed(examples.select("toxic", F.explode(all_terms(text_or_empty())).alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")
    ).where("toxic > 1"))
    rate = both.toxic / both.n
    clean = F.col("n") - F.col("toxic")
    ratio = F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * rate)) + F.when(
        clean > 0, clean * F.log(F.greatest(clean, F.lit(1)) / (F.col("n") * (1 - rate)))
    ).otherwise(0.0)
    marked = counts.withColumn("ratio", ratio).where(
        (F.col("toxic") * 2 > F.col("n")) & (F.col("toxic") > F.col("n") * rate) & (F.col("ratio") > math.log(max(counts.count(), 2)))
    )
    return [r.term for r in marked.orderBy(F.desc("ratio"), "term").collect()]


@dataclass(frozen=True)
class ExampleIndex:
    """Unit vectors of labelled examples as postings by term, with the highest weight of each block of examples."""

    postings: dict[int, tuple[np.ndarray, np.ndarray]]
    block_tops: dict[int, tuple[np.ndarray, np.ndarray]]
    ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, ids: list[int], labels: list[int], vectors: list[dict[int, float]]) -> ExampleIndex:
        rows: dict[int, list[tuple[int, float]]] = {}
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                rows.setdefault(term, []).append((i, weight))
        postings = {t: (np.array([i for i, _ in r]), np.array([w for _, w in r])) for t, r in rows.items()}
        tops = {}
        for term, (at, weight) in postings.items():
            blocks, first = np.unique(at // BLOCK, return_index=True)
            tops[term] = (blocks, np.maximum.reduceat(weight, first))
        return cls(postings, tops, np.array(ids, dtype=np.int64), np.array(labels, dtype=float))

    def nearest(self, vector: dict[int, float], k: int, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples that share a term, nearest first; of equal ones, the first met."""
        known = [(t, w) for t, w in vector.items() if t in self.postings]
        best_at, best = np.empty(0, dtype=int), np.empty(0)
        if not known:
            return best_at, best
        bounds = np.zeros(len(self.labels) // BLOCK + 1)
        for term, weight in known:
            blocks, tops = self.block_tops[term]
            bounds[blocks] += weight * tops
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) >= k and bounds[block] <= best[-1] + 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in known:
                at, weights = self.postings[term]
                lo, hi = np.searchsorted(at, (block * BLOCK, (block + 1) * BLOCK))
                scores[at[lo:hi] - block * BLOCK] += weight * weights[lo:hi]
            found = np.flatnonzero(scores)
            found = found[found + block * BLOCK != leave_out]
            best_at, best = np.append(best_at, found + block * BLOCK), np.append(best, scores[found])
            order = np.lexsort((best_at, -best))[:k]
            best_at, best = best_at[order], best[order]
        return best_at, best


def _unit(counts: Counter[int], idf: np.ndarray) -> dict[int, float]:
    raw = {t: (1 + math.log(n)) * float(idf[t]) for t, n in sorted(counts.items())}
    norm = math.sqrt(sum(w * w for w in raw.values()))
    return {t: w / norm for t, w in raw.items()} if norm else {}


def _vote(index: ExampleIndex, at: np.ndarray, cosines: np.ndarray, rate: float) -> float:
    """The share of toxic neighbours, weighted by cosine; ``rate`` counts as one half neighbour."""
    return float(((cosines * index.labels[at]).sum() + 0.5 * rate) / (cosines.sum() + 0.5))


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, neighbours: int = 15, max_examples: int = 10_000
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: toxic) and ``evidence`` (doc_id and cosine of the nearest examples).

    ``labelled`` has doc_id and toxic (1 or 0; others are ignored) for documents
    of ``docs``; at most ``max_examples`` of them, the first by hash, are
    learned from. Document frequencies count all documents. A null or empty
    text, and any without a term that marks toxic examples, scores as such
    examples do. Without examples of both kinds every score is the same.
    """
    order = F.xxhash64(F.lit("toxicity"), F.col("doc_id"))
    chosen = checkpointed(
        labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
        .orderBy(order, "doc_id").limit(max_examples)
    )
    vocabulary = {t: i for i, t in enumerate(marker_terms(docs.join(F.broadcast(chosen), "doc_id")))}

    @F.pandas_udf("array<int>")
    def marks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([count_marks(text, vocabulary) for text in batch])

    vectors = checkpointed(docs.select("doc_id", marks(text_or_empty()).alias("marks")))
    idf = np.full(len(vocabulary), math.log(1.0 + vectors.count()))
    for row in vectors.select(F.explode(F.array_distinct("marks")).alias("term")).groupBy("term").count().collect():
        idf[row.term] -= math.log(row["count"])
    examples = vectors.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).collect()
    bare = [r.toxic for r in examples if not r.marks]
    rate = (sum(bare) + 0.5) / (len(bare) + 1)
    marked = [(_unit(Counter(r.marks), idf), r) for r in examples if r.marks]
    # Examples with the same main term share blocks, which keeps the bounds of the other blocks low.
    marked.sort(key=lambda e: (max(e[0], key=e[0].get), e[1].doc_id))
    units = [unit for unit, _ in marked]
    index = ExampleIndex.of([r.doc_id for _, r in marked], [r.toxic for _, r in marked], units)
    votes = [_vote(index, *index.nearest(u, neighbours, leave_out=i), rate) for i, u in enumerate(units)]
    calibration = fit_calibration(np.array(votes + [rate] * len(bare)), np.array([*index.labels, *bare]))

    @F.pandas_udf("struct<score:double,evidence:array<struct<doc_id:long,cosine:double>>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Many texts hold the same few marks.
        search = lru_cache(1 << 16)(lambda marks: index.nearest(_unit(Counter(marks), idf), neighbours))
        for batch in batches:
            found = [search(tuple(sorted(m))) for m in batch]
            yield pd.DataFrame({
                "score": calibration(np.array([_vote(index, at, cosines, rate) for at, cosines in found])),
                "evidence": [[{"doc_id": int(index.ids[i]), "cosine": float(c)} for i, c in zip(at, cosines, strict=True)] for at, cosines in found],
            })

    return vectors.select("doc_id", judge("marks").alias("found")).select("doc_id", "found.*")
