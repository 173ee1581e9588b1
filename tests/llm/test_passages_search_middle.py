"""Passage removal, lexical search and reordering against plain Python versions, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import fill_in_middle, lexical_search, passage_dedup

ROW = "doc_id long, text string, part int, score double"


@pytest.fixture(scope="module")
def texts():
    """Texts with shared passages, borders inside characters, nulls, repeated ids and a very long text."""
    draw = random.Random(3)
    some = lambda n: "".join(draw.choice("abcdef é\n.") for _ in range(n))
    passages = [some(n) for n in (48, 50, 51, 90, 300)] + ["ab" * 40, "a" * 120, "é" * 60]
    made = []
    for i in range(120):
        parts = [draw.choice([some(draw.choice([1, 3, 20, 200])), draw.choice(passages), draw.choice(passages)[: draw.randrange(30, 99)]]) for _ in range(draw.randrange(5))]
        made.append((i if i % 11 else i // 2, "".join(parts)))
    return [*made, (None, passages[3] + "x"), (None, passages[3] + "x"), (500, None), (501, ""), (502, some(150_000)), (9, made[9][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, -1, 0.5) for i, t in texts], ROW).checkpoint()


def without_passages(texts):
    key = lambda i: math.inf if i is None else i
    first = {}
    data = [(i, (t or "").encode()) for i, t in texts]
    for i, t in data:
        for s in range(len(t) - 49):
            first[t[s:s + 50]] = min(first.get(t[s:s + 50], math.inf), key(i))
    for i, t in data:
        gone = bytearray(len(t))
        for s in range(len(t) - 49):
            if first[t[s:s + 50]] < key(i):
                gone[s:s + 50] = b"x" * 50
        yield i, len(t), gone.count(b"x"), len(re.findall(b"x+", gone)), bytes(c for c, g in zip(t, gone) if not g)


@pytest.mark.parametrize("part_bytes, hot_parts", [(1 << 30, 64), (40_000, 64), (40_000, 0)])
def test_passages_stay_in_their_first_document(docs, texts, part_bytes, hot_parts):
    found = passage_dedup.without_repeated_passages(docs, part_bytes, hot_parts).collect()
    rows = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found]
    expected = list(without_passages(texts))
    assert Counter(rows) == Counter(expected) and sum(r[2] for r in expected) > 5000


@pytest.mark.parametrize("part_bytes, hot_docs", [(1 << 30, 20_000), (60_000, 20_000), (60_000, 3)])
def test_copies_and_long_quotations_keep_only_what_is_new(spark, part_bytes, hot_docs):
    draw = random.Random(8)
    some = lambda n: "".join(draw.choice("abcdef é\n.") for _ in range(n))
    sources, texts = [some(3000) for _ in range(6)] + ["-" * 3000, "ab" * 1500], []
    for i in range(90):
        a, b = draw.sample(sources, 2)
        cut, end = draw.randrange(3000), draw.randrange(3000)
        texts.append((draw.choice([i, i, i // 2, None]), draw.choice([a, a[:cut] + some(2) + a[cut:], a[cut:] + b[:end], b[:end] + a[:end] + b[:end]])))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3).checkpoint()
    found = passage_dedup.without_repeated_passages(docs, part_bytes, hot_docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == Counter(without_passages(texts))


def test_copied_texts_are_not_compared_again():
    draw = random.Random(4)
    text = bytes(draw.choices(b"abcdefgh \n", k=20_000))
    parts = [pd.DataFrame({"part": part, "doc_id": [part, part + 10], "text": [text, b"x" * part + text]}) for part in range(4)]
    offered = pd.concat([passage_dedup._offered(docs, 2) for docs in parts])
    gone = pd.concat([passage_dedup._held_before(rows) for _, rows in offered.groupby("bucket")])
    asked = [passage_dedup._asked(docs, gone[gone["part"] == part], 2)["hashes"].map(len).sum() for part, docs in enumerate(parts)]
    assert asked[0] > 5000 and max(asked[1:]) < asked[0] / 10


def test_anchors_of_few_documents_are_not_dealt_out_again():
    listed = lambda *anchors: np.array(anchors, "<u4").tobytes()
    # Anchor 1 is in one document of each of 100 parts, anchor 2 in over 500 of one part, anchor 3 in a single one.
    rows = pd.DataFrame({"part": range(100), "bucket": 0, "hashes": [listed(1, *[2] * 10, 3), *[listed(1)] * 99]})
    answers = passage_dedup._answered(rows, 200)
    assert set(answers["shared"]) == {listed(1)} and list(answers["hot"]) == [listed(2), *[b""] * 99]


def test_common_prefixes_equal_those_of_sorted_suffixes():
    symbols = np.array([1, 2, 1, 2, 1, 2, 3, 1, 2, 1, 9, 1, 2, 3, 1, 2, 1, 7], np.int32)
    order, border = passage_dedup.common_prefixes(symbols, 4)
    starts = [np.roll(symbols, -i)[:4].tolist() for i in order]
    assert starts == sorted(starts)
    assert border.tolist() == [True, *[a != b for a, b in zip(starts, starts[1:])]]


def ranked(texts, query, count):
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    held = [(i, Counter(tokens(t))) for i, t in texts if tokens(t)]
    total = sum(c.total() for _, c in held)
    scores = []
    for i, c in held:
        m, score = 75 + 25 * c.total() * len(held) // total, 0
        for t in tokens(query):
            df = sum(t in other for _, other in held)
            score += math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
        if score > 0:
            scores.append((-score, math.inf if i is None else i))
    return [(rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1)]


def test_best_documents_are_those_of_a_full_comparison(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "A1", "a1"]
    text = lambda n: draw.choice([" ", "-", ", "]).join(draw.choices(words, weights=[1 / (i + 1) for i in range(64)], k=n))
    texts = [(i % 900, text(draw.randrange(1, 60))) for i in range(1000)] + [(None, "w1 w2 w63"), (901, None), (902, "!?"), (903, text(20_000))]
    items = [(1, text(8)), (2, text(30)), (3, "w1 w1 w1"), (4, None), (5, "unheard"), (6, "Été A1"), (6, "Été A1")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id long, text string, number long").repartition(3)
    found = lexical_search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 15).collect()
    expected = Counter((i, *row) for i, query in dict(items).items() for row in ranked(texts, query, 15))
    assert Counter(map(tuple, found)) == expected


def test_boundaries_by_rank_select_and_bisection():
    for text in ("", "\n", "a", "one two\nthree\n\n four", "é\n" * 200 + "x", "\n\n\n", " a"):
        for unit, pattern in (("line", r"[^\n]*\n|[^\n]+"), ("word", r"[^ \n]*[ \n]|[^ \n]+")):
            found, units = fill_in_middle.Boundaries(text, fill_in_middle.UNITS[unit]), re.findall(pattern, text)
            assert found.units == len(units)
            assert [found.cut(i) for i in range(len(units) + 1)] == [len("".join(units[:i])) for i in range(len(units) + 1)]


@pytest.mark.parametrize("percent", [100, 40])
def test_reordered_texts_can_be_restored(spark, docs, texts, percent):
    extra = [(700, "holds <S>\na marker"), (701, "<\nP>\n<"), (702, "M>\n<P\n>")]
    docs = docs.unionByName(spark.createDataFrame([(i, t, 0, 0.0) for i, t in extra], ROW))
    made = fill_in_middle.fill_in_middle(docs, percent=percent)
    rows = made.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    expected = Counter()
    for i, text in [*texts, *extra]:
        text = text or ""
        h = [int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
            expected[i, len(lines), "plain", None, None, text, text] += 1
        else:
            form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
            expected[i, len(lines), form, len(p), len(m), out, text] += 1
    assert Counter(map(tuple, rows)) == expected


def test_empty_tables(spark, docs):
    nothing, items = docs.where("false"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for made in (
        passage_dedup.without_repeated_passages(nothing), fill_in_middle.fill_in_middle(nothing),
        lexical_search.ranked_documents(nothing, items), lexical_search.ranked_documents(docs, items.where("false")),
    ):
        assert made.count() == 0
