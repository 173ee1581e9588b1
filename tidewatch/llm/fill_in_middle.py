"""Reorder documents so that a model learns to fill in a missing middle.

A text is cut in three between its units, such as lines, and written with the
middle last. The cuts are found on a wavelet matrix over the classes of its
characters: how many units end before a place is a sum of ranks, and the place
where a given number of units has ended is a select, or a bisection on ranks
where characters of several classes end a unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OTHER, SPACE, STOP, LINE = range(4)  # classes of characters
LEVELS = 2  # bits of a class
CLASSES = np.zeros(128, np.uint8)
CLASSES[[9, 11, 12, 13, 32]] = SPACE
CLASSES[[ord(c) for c in ".!?"]] = STOP
CLASSES[10] = LINE
# After characters of which classes a text may be cut.
UNITS = {"line": (LINE,), "word": (SPACE, LINE)}


class Bits:
    """A row of bits with counts of the ones before each 64 of them."""

    def __init__(self, bits: np.ndarray):
        self.size = len(bits)
        padded = np.zeros(self.size // 64 * 64 + 64, np.uint8)
        padded[: self.size] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, bit: int, end: int) -> int:
        """How many of the first ``end`` bits equal ``bit``."""
        word, rest = divmod(end, 64)
        ones = int(self.before[word]) + (int(self.words[word]) & ((1 << rest) - 1)).bit_count()
        return ones if bit else end - ones

    def select(self, bit: int, count: int) -> int:
        """The place of the ``count``-th bit (from 1) that equals ``bit``."""
        before = self.before if bit else np.arange(len(self.before)) * 64 - self.before
        word = int(np.searchsorted(before, count)) - 1
        low, high = word * 64, word * 64 + 63
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(bit, middle + 1) >= count else (middle + 1, high)
        return low


class WaveletMatrix:
    """Small numbers in order, with the highest bits first and each level's zeros before its ones."""

    def __init__(self, values: np.ndarray, levels: int = LEVELS):
        self.size, self.levels = len(values), []
        for level in reversed(range(levels)):
            bits = values >> level & 1
            self.levels.append(Bits(bits))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def _steps(self, value: int) -> Iterator[tuple[Bits, int, int]]:
        for level, bits in enumerate(self.levels):
            bit = value >> (len(self.levels) - 1 - level) & 1
            yield bits, bit, bits.rank(0, bits.size) if bit else 0

    def rank(self, value: int, end: int) -> int:
        """How many of the first ``end`` numbers equal ``value``."""
        start = 0
        for bits, bit, shift in self._steps(value):
            start, end = shift + bits.rank(bit, start), shift + bits.rank(bit, end)
        return end - start

    def select(self, value: int, count: int) -> int:
        """The place of the ``count``-th number (from 1) that equals ``value``."""
        steps, start = list(self._steps(value)), 0
        for bits, bit, shift in steps:
            start = shift + bits.rank(bit, start)
        place = start + count - 1
        for bits, bit, shift in reversed(steps):
            place = bits.select(bit, place - shift + 1)
        return place


class Boundaries:
    """Where the units of a text end. What is left after the last of its ``ends`` characters is a unit too."""

    def __init__(self, text: str, ends: tuple[int, ...]):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        self.matrix, self.ends = WaveletMatrix(np.where(points < 128, CLASSES[points & 127], OTHER).astype(np.uint8)), ends
        self.ended = self.count(self.matrix.size)
        open_end = self.matrix.size > 0 and self.ended == self.count(self.matrix.size - 1)
        self.units = self.ended + int(open_end)

    def count(self, end: int) -> int:
        """How many units end within the first ``end`` characters."""
        return sum(self.matrix.rank(c, end) for c in self.ends)

    def cut(self, units: int) -> int:
        """How many characters the first ``units`` units have."""
        if units <= 0 or units > self.ended:
            return 0 if units <= 0 else self.matrix.size
        if len(self.ends) == 1:
            return self.matrix.select(self.ends[0], units) + 1
        low, high = units, self.matrix.size
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(middle) >= units else (middle + 1, high)
        return low


def _draw(seed: int, number: int) -> Column:
    """A number below 2^32 that depends on the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, unit: str = "line", percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, ``n`` units, ``form``, prefix_chars, middle_chars and ``output``.

    Of all documents, ``percent`` in a hundred are cut; of these, ``suffix_first``
    in a hundred have the form spm (suffix, prefix, middle), the others psm.
    Texts that are empty or hold a marker stay as they are, as form plain,
    without cuts. A null text is empty. Copies of a row come out alike, and a
    null doc_id draws as an empty one. Other columns are left out.
    """
    ends = UNITS[unit]

    @F.pandas_udf("struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>")
    def reorder(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, one, other, chance, order in zip(*batch, strict=True):
                found = Boundaries(text, ends)
                if not text or chance % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((found.units, "plain", None, None, text))
                    continue
                start, end = (found.cut(u) for u in sorted((one % (found.units + 1), other % (found.units + 1))))
                prefix, middle, suffix = text[:start], text[start:end], text[end:]
                if order % 100 < suffix_first:
                    rows.append((found.units, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"))
                else:
                    rows.append((found.units, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"))
            columns = ["n", "form", "prefix_chars", "middle_chars", "output"]
            yield pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.select("doc_id", reorder(text_or_empty(), *[_draw(seed, i) for i in range(4)]).alias("made")).select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    after = lambda marker: F.instr(output, marker) + len(marker)
    last = F.substring(output, after(MIDDLE), F.length(output))

    def parts(second: str) -> tuple[Column, Column]:
        first = F.substring(output, F.lit(len(PREFIX) + 1), F.instr(output, second) - len(PREFIX) - 1)
        return first, F.substring(output, after(second), F.instr(output, MIDDLE) - after(second))

    prefix, suffix = parts(SUFFIX)
    suffix_before, prefix_after = parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, last, suffix)).when(form == "spm", F.concat(prefix_after, last, suffix_before)).otherwise(output)
