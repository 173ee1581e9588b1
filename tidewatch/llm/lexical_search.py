"""The documents that match a text best by its terms, ranked exactly.

Of each document only the terms of the queries are kept, the most frequent
first. Documents whose vectors begin alike share a path of a tree. Each branch
knows the highest frequency of every term and the lowest length figure below
it, which together bound the score of all its documents. A query walks the
tree depth first, the most promising branch first, and leaves out those that
can't reach the best documents found so far.

Every task grows trees over a bounded number of its documents and returns the
best of them, so that only a few rows for each query are compared in the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import text_or_empty

LEAF = 128  # documents of a branch that isn't divided further
TREE_CELLS = 1 << 24  # documents times terms of one tree
QUERIES_AT_ONCE = 2000
SALTS = 64
UNNAMED = np.iinfo(np.int64).max
# ASCII letters and digits and all bytes of other characters make terms; only A-Z changes case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The terms of a text in order."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Query:
    """A query's terms as numbers, each with its weight times its occurrences."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def gains(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a document's score. It grows with ``tf`` and falls with ``m``."""
    tf = tf.astype(np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class DocumentTree:
    """Documents in the order of their vectors, as a tree of the paths that they share."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, vectors: list[dict[int, int]], n_terms: int):
        paths = [np.array(sorted(v), ">u4").tobytes() for v in vectors]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.ids, self.m = ids[order], m[order]
        self.tf = np.zeros((n_terms, len(order)), np.int32)
        for place, row in enumerate(order):
            self.tf[list(vectors[row]), place] = list(vectors[row].values())
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow([paths[row] for row in order])
        starts = np.array([lo for lo, _ in self.ranges])
        self.most = np.empty((n_terms, len(starts)), np.int32)
        self.least = np.empty(len(starts), np.int64)
        for node in reversed(range(len(starts))):
            below, (lo, hi) = self.children[node], self.ranges[node]
            self.most[:, node] = (self.most[:, below] if below else self.tf[:, lo:hi]).max(axis=1)
            self.least[node] = (self.least[below] if below else self.m[lo:hi]).min()

    def _grow(self, paths: list[bytes]) -> None:
        """Divide each branch where its paths part; small neighbours stay together in one leaf."""
        self.ranges, self.children = [(0, len(paths))], [[]]
        node = 0
        while node < len(self.ranges):
            lo, hi = self.ranges[node]
            first, last = paths[lo], paths[hi - 1]
            if hi - lo > LEAF and first != last:
                depth = 0
                while first[depth:depth + 4] == last[depth:depth + 4]:
                    depth += 4
                start, steps = lo, [i for i in range(lo + 1, hi) if paths[i][depth:depth + 4] != paths[i - 1][depth:depth + 4]]
                for at, after in zip(steps, [*steps[1:], hi], strict=True):
                    if after - start > LEAF:
                        self._add(node, start, at)
                        start = at
                self._add(node, start, hi)
            node += 1

    def _add(self, parent: int, lo: int, hi: int) -> None:
        self.children[parent].append(len(self.ranges))
        self.ranges.append((lo, hi))
        self.children.append([])

    def search(self, query: Query, best: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
        """The ``count`` best of ``best`` and the documents of the tree, as (minus score, id)."""
        bounds = query.weights @ gains(self.most[query.terms], self.least)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bounds[node] <= 0 or (len(best) == count and bounds[node] < -best[-1][0]):
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
                continue
            lo, hi = self.ranges[node]
            scores = query.weights @ gains(self.tf[query.terms, lo:hi], self.m[lo:hi])
            good = np.flatnonzero(scores >= max(1, -best[-1][0] if len(best) == count else 1))
            if len(good):
                best = sorted([*best, *zip((-scores[good]).tolist(), self.ids[lo:hi][good].tolist(), strict=True)])[:count]
        return best


def _statistics(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, their terms with repeats, and the number of documents that hold each query term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = terms(text)
                rows[-1] += bool(found)
                rows[-2] += len(found)
                rows.update(numbers[t] for t in set(found) & numbers.keys())
        yield pd.DataFrame(list(rows.items()), columns=["term", "n"])

    total = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in total.collect()}  # at most one row for each query term, and two
    return found.pop(-1, 0), found.pop(-2, 0), found


def _search_block(docs: DataFrame, items: list, count: int) -> DataFrame:
    wanted = [Counter(terms(r.text)) for r in items]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    n_docs, n_terms, df = _statistics(docs, numbers)
    by_frequency = {old: new for new, old in enumerate(sorted(numbers.values(), key=lambda i: (-df.get(i, 0), i)))}
    weight = {i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(i, 0) + 1))) for i in numbers.values()}
    queries = [
        Query(at, np.array([by_frequency[numbers[t]] for t in found], np.int64), np.array([n * weight[numbers[t]] for t, n in found.items()], np.int64))
        for at, found in enumerate(wanted) if found
    ]
    numbers = {t: by_frequency[i] for t, i in numbers.items()}
    at_once = max(LEAF, TREE_CELLS // max(len(numbers), 1))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple[int, int]]] = {q.number: [] for q in queries}
        ids, m, vectors = [], [], []

        def look() -> None:
            tree = DocumentTree(np.array(ids, np.int64), np.array(m, np.int64), vectors, len(numbers))
            for q in queries:
                best[q.number] = tree.search(q, best[q.number], count)
            for kept in (ids, m, vectors):
                kept.clear()

        for batch in batches:
            for doc_id, named, text in zip(batch["doc_id"], batch["named"], batch["text"], strict=True):
                found = Counter(terms(text))
                vector = {numbers[t]: n for t, n in found.items() if t in numbers}
                if vector:
                    ids.append(doc_id if named else UNNAMED)
                    m.append(75 + 25 * found.total() * n_docs // n_terms)
                    vectors.append(vector)
                    if len(ids) == at_once:
                        look()
        if ids:
            look()
        rows = [(q, i, -s) for q, found in best.items() for s, i in found]
        yield pd.DataFrame(rows, columns=["number", "doc_id", "score"]).astype("int64")

    named = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text")
    found = named.mapInPandas(search, "number long, doc_id long, score long").withColumn("salt", F.spark_partition_id() % SALTS)
    order = [F.desc("score"), "doc_id"]
    some = found.withColumn("rank", F.row_number().over(Window.partitionBy("number", "salt").orderBy(*order))).where(F.col("rank") <= count)
    top = some.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*order))).where(F.col("rank") <= count)
    names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], "number long, item_id long")
    return top.join(F.broadcast(names), "number").select("item_id", "rank", F.nullif("doc_id", F.lit(UNNAMED)).alias("doc_id"), "score")


def ranked_documents(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` best documents for each of ``items`` (item_id, text): item_id, rank, doc_id and score.

    Equal scores are ranked by doc_id, null last. Documents with a score of 0 are
    left out, so an item without terms, or without a match, has no rows. A null
    text has no terms. Repeated documents are each ranked; repeated items count
    once. Items are searched in blocks, each in two passes over the documents.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")).distinct()
    blocks = items.count() // QUERIES_AT_ONCE + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        part = _search_block(docs, items.where(block == number).collect(), count)  # about QUERIES_AT_ONCE rows
        found = part if found is None else found.unionByName(part)
    return found
