"""Remove passages that an earlier document already holds, to the byte.

A byte goes if it lies in a string of ``SPAN`` bytes that also starts in a
document with a smaller id. Strings are compared on the Burrows-Wheeler
transform of the texts around them: starting from single symbols, the intervals
of all strings of one length are extended backwards by one symbol at a time,
which finds the borders between neighbouring suffixes by increasing length of
their common prefix, and ends at the wanted length.

Copied texts and long quotations are found by larger pieces first. Texts are cut
where their bytes say so, which is at the same places in each copy, and a piece
reaches so far into the next one that each string lies in one piece. A piece that
an earlier document has goes as a whole. None of its strings occurs here first, so
the comparison can do without them, and copies add next to nothing to it.

No task could hold the transform of a corpus. So each string is represented by
the anchor in it, the ``CORE`` bytes with the least hash, which is the same
wherever the string occurs. Anchors that only one document has are put aside;
each of the others is sent with its surroundings to the task that compares this
anchor, where the anchor counts as one symbol. Documents travel in parts of
bounded size; equal surroundings are folded into one in each part and task, and
an anchor that very many documents have is dealt out once more by the bytes next
to it. A passage that much of the corpus repeats is therefore no burden.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import checkpointed
from tidewatch.sources.tables import new_workspace

SPAN = 50  # bytes of a string that counts as repeated
CORE = 32  # bytes of an anchor
SIDE = SPAN - CORE  # bytes that a string can have on either side of its anchor
WIDTH = 2 * SIDE + 1  # symbols of an anchor with its surroundings
PART_BYTES = 24 << 20
CHUNK_BYTES = 1 << 19
COMPARED = 40_000  # surroundings in one transform
HOT_DOCS = COMPARED // 2  # an anchor that more documents have is dealt out by its neighbours too
PIECE_BYTES = 256  # usual distance between the cuts of a text
LEAST_PIECE = 64  # a cut closer than this to the one before doesn't count, which spares repetitive texts
OUTSIDE = 0xFF  # no byte of UTF-8
LAST = np.iinfo(np.int64).max  # stands for a doc_id that is null

# Least and most bytes before the anchor that the strings of a share of a hot anchor have.
SHARES = ((0, 0), (1, 1), (2, 3), (4, 7), (8, 10), (11, 14), (15, 16), (17, 17), (18, 18))
AROUND = np.dtype([
    ("anchor", "<u8"), ("text", "u1", (2 * SIDE,)), ("least", "u1"), ("most", "u1"), ("id", "<i8"), ("part", "<i4"), ("row", "<i4"), ("at", "<i8"),
])
RUN = np.dtype([("row", "<i4"), ("start", "<i8"), ("end", "<i8")])
PIECE = np.dtype([("digest", "<u8", (2,)), ("id", "<i8"), ("number", "<i4")])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _over_windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done:]) if done < width else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors in ``data``: of each ``SPAN`` bytes in a row, the ``CORE`` bytes with the least hash."""
    if len(data) < SPAN:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, factor, done = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while done < CORE:
        hashes = hashes[:-done] * np.uint64(factor) + hashes[done:]
        factor, done = factor * factor % (1 << 64), done * 2
    hashes = _mixed(hashes)
    least = _over_windows(hashes, SIDE + 1, np.minimum)
    edge = np.zeros(SIDE, np.uint64)
    places = np.flatnonzero(_over_windows(np.concatenate([edge, least, edge]), SIDE + 1, np.maximum) == hashes)
    return places, hashes[places]


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts joined with room between them, in chunks: bytes, first row and ends, and where each text starts."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK_BYTES):
            size += len(texts[last])
            last += 1
        room = bytes([OUTSIDE]) * SIDE
        starts = np.cumsum([SIDE] + [len(t) + SIDE for t in texts[first:last]])
        yield np.frombuffer(room + room.join(texts[first:last]) + room, np.uint8), np.arange(first, last), starts[:-1]
        first = last


def _pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: its bytes, first row and starts, and of each piece the place in the chunk and the run in its text."""
    for data, rows, starts in _chunks(texts):
        lengths = np.array([len(texts[r]) for r in rows])
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        cuts = np.flatnonzero(words * np.uint64(0x9E3779B97F4A7C15) < np.uint64((1 << 64) // PIECE_BYTES))
        cuts = cuts[np.diff(cuts, prepend=-LEAST_PIECE) >= LEAST_PIECE]
        places = np.union1d(cuts, starts)
        of = np.searchsorted(starts, places, side="right") - 1
        # Where a string can start: nowhere in a text that is shorter than one.
        inside = (of >= 0) & (places - starts[of] <= lengths[of] - SPAN)
        places, of = places[inside], of[inside]
        pieces = np.empty(len(places), RUN)
        pieces["row"], pieces["start"] = rows[of], places - starts[of]
        pieces["end"] = lengths[of]
        follows = np.flatnonzero(of[1:] == of[:-1])
        pieces["end"][follows] = pieces["start"][follows + 1] + SPAN - 1
        yield data, rows, starts, places, pieces


def _later(pieces: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same piece."""
    later = np.zeros(len(pieces), bool)
    if len(pieces):
        order = np.lexsort((pieces["id"], pieces["digest"][:, 1], pieces["digest"][:, 0]))
        digests, ids = pieces["digest"][order], pieces["id"][order]
        firsts = np.flatnonzero(np.r_[True, (digests[1:] != digests[:-1]).any(axis=1)])
        later[order] = ids > np.repeat(ids[firsts], np.diff(np.r_[firsts, len(ids)]))
    return later


def _offered(docs: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The pieces of a part by bucket, and the numbers of those that an earlier document of the part has."""
    docs = _ordered(docs)
    part, ids = int(docs["part"].iloc[0]), docs["doc_id"].to_numpy(np.int64)
    found, count = [np.empty(0, PIECE)], 0
    for data, _, _, places, runs in _pieces(list(docs["text"])):
        view, one = memoryview(data), np.empty(len(runs), PIECE)
        ends = places + runs["end"] - runs["start"]
        digests = b"".join(hashlib.blake2b(view[a:b], digest_size=16).digest() for a, b in zip(places.tolist(), ends.tolist(), strict=True))
        one["digest"] = np.frombuffer(digests, "<u8").reshape(-1, 2)
        one["id"], one["number"] = ids[runs["row"]], np.arange(count, count + len(runs))
        found.append(one)
        count += len(runs)
    pieces = np.concatenate(found)
    later = _later(pieces)
    known, pieces = pieces["number"][later], pieces[~later]
    to = (pieces["digest"][:, 0] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    pieces, to = pieces[order], to[order]
    cuts = np.flatnonzero(np.diff(to, prepend=-1))
    return pd.DataFrame({
        "part": np.full(len(cuts) + 1, part, np.int32), "bucket": np.r_[part % buckets, to[cuts]].astype(np.int32),
        "pieces": [b"", *[p.tobytes() for p in np.split(pieces, cuts[1:]) if len(p)]], "gone": [known.tobytes(), *[b""] * len(cuts)],
    })


def _held_before(rows: pd.DataFrame) -> pd.DataFrame:
    """The numbers of the pieces of each part that an earlier document has."""
    pieces = np.frombuffer(b"".join(rows["pieces"]), PIECE)
    ends = np.cumsum(rows["pieces"].map(len).to_numpy(np.int64) // PIECE.itemsize)
    later = _later(pieces)
    gone = [p["number"][of].tobytes() for p, of in zip(np.split(pieces, ends[:-1]), np.split(later, ends[:-1]), strict=True)]
    return pd.DataFrame({"part": rows["part"], "gone": rows["gone"] + pd.Series(gone, rows.index, object)})


def _anchored(texts: list[bytes], gone: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: its bytes, of each anchor the place in the chunk, hash, row and place in the text, and the runs of the pieces that go.

    Anchors that have all their strings in pieces with a number in ``gone`` are left out.
    """
    gone, count = np.sort(gone), 0
    for data, rows, starts, begins, pieces in _pieces(texts):
        goes = np.zeros(len(pieces), bool)
        goes[gone[slice(*np.searchsorted(gone, [count, count + len(pieces)]))] - count] = True
        count += len(pieces)
        places, hashes = anchors(data)
        of = np.searchsorted(starts, places, side="right") - 1
        at = places - starts[of]
        lengths = np.array([len(texts[r]) for r in rows])
        # The first and last start of a string with the anchor, and the pieces that stay up to there.
        first, last = places - np.minimum(SIDE, at), np.minimum(places, starts[of] + lengths[of] - SPAN)
        stay = np.r_[0, np.cumsum(~goes)]
        needed = stay[np.searchsorted(begins, last, side="right")] > stay[np.maximum(np.searchsorted(begins, first, side="right") - 1, 0)]
        inside = (of >= 0) & (at + CORE <= lengths[of]) & (first <= last) & needed
        yield data, places[inside], hashes[inside], rows[of[inside]], at[inside], pieces[goes]


def _ordered(docs: pd.DataFrame) -> pd.DataFrame:
    """The documents of a part in an order of their own, whatever order they arrive in."""
    return docs.sort_values(["doc_id", "text"], ignore_index=True)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(buckets)


def _numbers(gone: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(gone.dropna()), "<i4")


def _asked(docs: pd.DataFrame, gone: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The anchors of a part by bucket, each listed as often as the number of documents with it has binary digits."""
    docs = _ordered(docs)
    found = [np.empty(0, np.uint64)]
    for _, _, hashes, rows, _, _ in _anchored(list(docs["text"]), _numbers(gone["gone"])):
        order = np.lexsort((rows, hashes))
        hashes, rows = hashes[order], rows[order]
        found.append(hashes[np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])]] if len(hashes) else hashes)
    every = np.concatenate(found)
    keys = np.sort(_bucket(every, buckets) << np.uint64(32) | every & np.uint64(0xFFFFFFFF))
    firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    keys = np.repeat(keys[firsts], np.frexp(np.diff(np.r_[firsts, len(keys)]))[1])
    of = (keys >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]]) if len(of) else np.empty(0, np.int64)
    return pd.DataFrame({
        "part": np.full(len(cuts), docs["part"].iloc[0], np.int32), "bucket": of[cuts].astype(np.int32),
        "hashes": [k.astype("<u4").tobytes() for k in np.split(keys, cuts[1:])] if len(cuts) else [],
    })


def _answered(rows: pd.DataFrame, hot_docs: int) -> pd.DataFrame:
    """Of the anchors that each part asked for, those that more than one document has, hot ones apart."""
    lists = [np.frombuffer(h, "<u4") for h in rows["hashes"]]
    distinct, digits = zip(*[np.unique(x, return_counts=True) for x in lists], strict=True)
    values, of_value = np.unique(np.concatenate(distinct), return_inverse=True)
    # At least so many documents have the anchor, and fewer than twice as many.
    counts = np.bincount(of_value, np.exp2(np.concatenate(digits) - 1))
    shared, hot = values[(counts > 1) & (counts <= hot_docs)], values[(counts > 1) & (counts > hot_docs)]
    of = lambda x, chosen: np.intersect1d(x, chosen, assume_unique=True).tobytes()
    return pd.DataFrame({"part": rows["part"], "bucket": rows["bucket"], "shared": [of(x, shared) for x in distinct], "hot": [of(x, hot) for x in distinct]})


def _runs(around: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The bytes covered by the strings that have from ``least`` to ``most`` bytes before their anchor."""
    runs = np.empty(len(around), RUN)
    runs["row"], runs["start"], runs["end"] = around["row"], around["at"] - most, around["at"] - least + SPAN
    return runs


def merged(runs: np.ndarray) -> np.ndarray:
    """Runs of a row that touch or overlap, joined."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs["start"], runs["row"]))]
    # Each row's places are moved beyond those of the row before, so that one running maximum serves all.
    shift = np.cumsum(np.r_[0, np.diff(runs["row"]) != 0]) * (int(runs["end"].max()) + 1)
    reach = np.maximum.accumulate(runs["end"] + shift)
    first = np.flatnonzero(np.r_[True, runs["start"][1:] + shift[1:] > reach[:-1]])
    joined = runs[first]
    joined["end"] = (reach - shift)[np.r_[first[1:] - 1, len(runs) - 1]]
    return joined


def _fold(around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Surroundings with equal ones side by side, the number of each one's group, and whether an earlier document has it too."""
    mix = around["anchor"].copy()
    for column in np.ascontiguousarray(around["text"]).view("<u4").T:
        mix = _mixed(mix + column.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    around = around[np.lexsort((around["id"], mix, around["anchor"]))]
    same = (around["anchor"][1:] == around["anchor"][:-1]) & (around["text"][1:] == around["text"][:-1]).all(axis=1)
    starts = np.flatnonzero(np.r_[True, ~same]) if len(around) else np.empty(0, np.int64)
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(around)]))
    return around, group, around["id"] > around["id"][starts][group]


def _surroundings(docs: pd.DataFrame, answers: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The surroundings of a part's shared anchors by bucket, and what is known to go already."""
    docs = _ordered(docs)
    part = int(docs["part"].iloc[0]) if len(docs) else 0
    asked = answers[answers["gone"].isna()]
    keyed = lambda column: np.sort(np.concatenate([np.empty(0, np.uint64)] + [
        np.frombuffer(v, "<u4").astype(np.uint64) | np.uint64(b) << np.uint64(32) for b, v in zip(asked["bucket"], asked[column], strict=True)
    ]))
    shared, hot = keyed("shared"), keyed("hot")
    ids = docs["doc_id"].to_numpy(np.int64)
    lengths = docs["text"].map(len).to_numpy(np.int64)
    found, copied = [np.empty(0, AROUND)], [np.empty(0, RUN)]
    for data, places, hashes, rows, at, pieces in _anchored(list(docs["text"]), _numbers(answers["gone"])):
        copied.append(pieces)
        keys = _bucket(hashes, buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
        for chosen, shares in ((shared, ((0, SIDE),)), (hot, SHARES)):
            if not len(chosen):
                continue
            kept = np.flatnonzero(chosen[np.minimum(np.searchsorted(chosen, keys), len(chosen) - 1)] == keys)
            for lo, hi in shares:
                one = np.empty(len(kept), AROUND)
                one["anchor"], one["id"], one["part"], one["row"], one["at"] = hashes[kept], ids[rows[kept]], part, rows[kept], at[kept]
                least = np.maximum(lo, SIDE - (lengths[rows[kept]] - at[kept] - CORE))
                most = np.minimum(hi, at[kept])
                fits = least <= most
                one, least, most, middle = one[fits], least[fits], most[fits], places[kept][fits]
                one["least"], one["most"] = least, most
                before, after = np.arange(SIDE), np.arange(SIDE)
                one["text"][:, :SIDE] = np.where(before >= SIDE - most[:, None], data[middle[:, None] - SIDE + before], OUTSIDE)
                one["text"][:, SIDE:] = np.where(after < SIDE - least[:, None], data[middle[:, None] + CORE + after], OUTSIDE)
                found.append(one)
    around, _, later = _fold(np.concatenate(found))
    known = merged(np.concatenate([*copied, _runs(around[later], around["least"][later].astype(np.int64), around["most"][later].astype(np.int64))]))
    around = around[~later]
    is_hot = np.isin(_bucket(around["anchor"], buckets) << np.uint64(32) | around["anchor"] & np.uint64(0xFFFFFFFF), hot)
    to = np.where(is_hot, _neighbours(around), around["anchor"])
    to = _bucket(to, buckets).astype(np.int64)
    order = np.lexsort((around["at"], around["row"], to))
    around, to = around[order], to[order]
    cuts = np.flatnonzero(np.r_[True, to[1:] != to[:-1]]) if len(to) else np.empty(0, np.int64)
    pieces = np.split(around, cuts[1:]) if len(cuts) else []
    return pd.DataFrame({
        "part": np.full(len(cuts) + 1, part, np.int32), "bucket": np.r_[part % buckets, to[cuts]].astype(np.int32),
        "around": [b"", *[p.tobytes() for p in pieces]], "known": [known.tobytes(), *[b""] * len(cuts)],
    })


def _neighbours(around: np.ndarray) -> np.ndarray:
    """A hash of a hot anchor and the bytes that all strings of its share have next to it."""
    share = np.searchsorted([hi for _, hi in SHARES], around["most"])
    lo, hi = np.array(SHARES)[share].T
    at = np.arange(2 * SIDE)
    common = np.where((at >= SIDE - lo[:, None]) & (at < 2 * SIDE - hi[:, None]), around["text"], OUTSIDE).astype(np.uint8)
    mix = around["anchor"] + share.astype(np.uint64)
    for column in np.ascontiguousarray(common).view("<u4").T:
        mix = _mixed(mix + column.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mix


def common_prefixes(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``symbols`` in order, and where one shares fewer than ``length`` symbols with the one before.

    ``symbols`` is read as a ring. The suffixes are sorted by doubling as far as
    needed to read off the transform, the symbol before each suffix. Sorting the
    transform leads from each suffix to the one that is a symbol shorter. In
    each round, strings one symbol longer than in the last are told apart: two
    neighbours that begin alike differ if what follows was told apart before.
    """
    n = len(symbols)
    rank, done = symbols.astype(np.int64), 1
    order = np.argsort(rank)
    while done <= length:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -done)
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        done *= 2
    transform = symbols[order - 1]
    shorter = np.argsort(transform.astype(np.int64) * n + np.arange(n))
    first = transform[shorter]
    border = np.r_[True, first[1:] != first[:-1]]
    for _ in range(length - 1):
        interval = np.cumsum(border, dtype=np.int32)
        alike = np.flatnonzero(~border)
        if not len(alike):
            break
        border[alike[interval[shorter[alike]] != interval[shorter[alike - 1]]]] = True
    return order, border


def _repeated(around: np.ndarray) -> np.ndarray:
    """For each of ``around`` and each number of bytes before the anchor: whether an earlier document has that string."""
    _, anchor = np.unique(around["anchor"], return_inverse=True)
    symbols = np.concatenate([around["text"][:, :SIDE], 256 + anchor[:, None], around["text"][:, SIDE:]], axis=1).astype(np.int32)
    order, border = common_prefixes(symbols.ravel(), SIDE + 1)
    of, start = np.divmod(order, WIDTH)
    before = SIDE - start
    valid = (before >= around["least"][of]) & (before <= around["most"][of])
    ids = np.where(valid, around["id"][of], LAST)
    starts = np.flatnonzero(border)
    earliest = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.r_[starts, len(order)]))
    gone = np.zeros((len(around), SIDE + 1), bool)
    hit = valid & (earliest < ids)
    gone[of[hit], before[hit]] = True
    return gone


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """What goes from each part, as far as the anchors of one bucket tell."""
    around, group, later = _fold(np.frombuffer(b"".join(rows["around"]), AROUND))
    least, most = around["least"].astype(np.int64), around["most"].astype(np.int64)
    found = [(around["part"][later], _runs(around[later], least[later], most[later]))]
    heads = np.flatnonzero(np.r_[True, np.diff(group) != 0]) if len(group) else np.empty(0, np.int64)
    names = around["anchor"][heads]
    # An anchor that has the same surroundings everywhere has nothing else to be compared with.
    varied = np.r_[False, names[1:] == names[:-1]] | np.r_[names[1:] == names[:-1], False] if len(heads) else np.empty(0, bool)
    compared, at = np.flatnonzero(varied), 0
    gone = np.zeros((len(heads), SIDE + 1), bool)
    while at < len(compared):
        end = min(at + COMPARED, len(compared))
        while end < len(compared) and names[compared[end]] == names[compared[end - 1]]:
            end += 1
        gone[compared[at:end]] = _repeated(around[heads[compared[at:end]]])
        at = end
    firsts = np.flatnonzero(~later & gone.any(axis=1)[group]) if len(group) else np.empty(0, np.int64)
    edges = np.diff(np.pad(gone[group[firsts]].astype(np.int8), ((0, 0), (1, 1))), axis=1)
    of, lo = np.nonzero(edges == 1)
    hi = np.nonzero(edges == -1)[1] - 1
    found.append((around["part"][firsts[of]], _runs(around[firsts[of]], lo, hi)))
    parts, runs = (np.concatenate(x) for x in zip(*found, strict=True))
    out = [(int(p), merged(runs[parts == p]).tobytes()) for p in np.unique(parts)]
    out += [(p, k) for p, k in zip(rows["part"], rows["known"], strict=True) if k]
    return pd.DataFrame(out, columns=["part", "runs"]).astype({"part": np.int32})


def _cut(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The documents of a part without the runs that go."""
    docs = _ordered(docs)
    runs = merged(np.frombuffer(b"".join(found["runs"]), RUN))
    cuts = np.searchsorted(runs["row"], np.arange(len(docs) + 1))
    kept, removed = [], []
    for row, text in enumerate(docs["text"]):
        at, pieces = 0, []
        own = runs[cuts[row]:cuts[row + 1]]
        for start, end in zip(own["start"].tolist(), own["end"].tolist(), strict=True):
            pieces.append(text[at:start])
            at = end
        kept.append(b"".join([*pieces, text[at:]]))
        removed.append(len(text) - len(kept[-1]))
    return pd.DataFrame({
        "doc_id": docs["doc_id"], "n_bytes": docs["text"].map(len).astype(np.int64), "n_removed": np.array(removed, np.int64),
        "n_spans": np.diff(cuts).astype(np.int64), "kept": kept,
    })


def without_repeated_passages(docs: DataFrame, part_bytes: int = PART_BYTES, hot_docs: int = HOT_DOCS) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept``, the bytes that stay.

    A null text is an empty one. A null doc_id comes after all others. Rows that
    repeat a doc_id are one document and take nothing from each other. Columns
    other than doc_id and text are left out; an empty table gives no rows. A cut
    can fall inside a character, so ``kept`` is binary.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    parts = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes) + 1
    # A bucketed table keeps each part together, so that the texts are shuffled once and not at every step.
    table = f"passages_{uuid.uuid4().hex}"
    of_part = F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(parts)).cast("int")
    texts.select(of_part.alias("part"), "doc_id", "text").repartition(parts, "part").write.format("parquet").options(
        path=f"{new_workspace(spark, 'passages')}/texts", compression="zstd"
    ).bucketBy(parts, "part").saveAsTable(table)
    texts = spark.table(table)

    offered = texts.groupBy("part").applyInPandas(lambda d: _offered(d, parts), "part int, bucket int, pieces binary, gone binary")
    gone = checkpointed(offered.groupBy("bucket").applyInPandas(_held_before, "part int, gone binary"))
    asked = texts.groupBy("part").cogroup(gone.groupBy("part")).applyInPandas(lambda d, g: _asked(d, g, parts), "part int, bucket int, hashes binary")
    answers = asked.groupBy("bucket").applyInPandas(lambda d: _answered(d, hot_docs), "part int, bucket int, shared binary, hot binary")
    answers = answers.unionByName(gone, allowMissingColumns=True)
    around = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(
        lambda d, a: _surroundings(d, a, parts), "part int, bucket int, around binary, known binary"
    )
    found = around.groupBy("bucket").applyInPandas(_compared, "part int, runs binary")
    cut = texts.groupBy("part").cogroup(found.groupBy("part")).applyInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))
