"""Find credentials in texts, by their form and by how random they are.

Three patterns give the base spans. Other long tokens of letters and digits
are tested for randomness in the encoding that their characters suggest: a
chi-squared test of uniform symbols, a runs test and a test of serial
correlation; tokens of letters alone also by their share of vowels, which sets
words apart. Tokens that pass are reported too. How high a p-value must be is
settled per encoding and class of token length, so that the false alarms among
the reported tokens stay few in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import checkpointed, text_or_empty

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
SPAN = "array<struct<start:int,rank:int,end:int,text:string>>"

DIGITS, LOWER, VOWELS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "aeiou"
# Symbols in the order of their values.
ENCODINGS = {
    "digits": DIGITS,
    "letters": LOWER,
    "mixed letters": LOWER.upper() + LOWER,
    "hex": DIGITS + LOWER[:6],
    "base36": DIGITS + LOWER,
    "base64": LOWER.upper() + LOWER + DIGITS + "+/",
}
# Minus log2 of a p-value is counted in steps of a quarter up to this many steps.
STEPS = 400
LAST_STEP = 26  # a p-value of 0.01; hardly any random token has a lower one


def _spans(text: Column, pattern: str, kind: str, fits: Column | None = None) -> Column:
    """Spans of the matches of a pattern, left to right. ``fits`` filters the array of matches by the given flags."""
    empty = F.array().cast(SPAN)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    flags = F.transform(hits, lambda _: F.lit(True)) if fits is None else fits
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), flags.alias("fits"))
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), part["hit"].alias("text"))
        return F.struct(end.alias("at"), F.when(part["fits"], F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(empty)


def base_spans(text: Column) -> Column:
    """Assignments of at least six characters to a secret's name, access key ids and long hexadecimal numbers."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    return F.concat(
        _spans(text, ASSIGN, "assign", F.transform(values, lambda v: F.length(v) >= 6)), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")
    )


def _chance_above(z: Column) -> Column:
    """The chance that a standard normal figure is above ``z``, by a logistic formula good to about 0.0002."""
    bounded = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(1.5976) * bounded + F.lit(0.07056) * bounded * bounded * bounded))


def randomness(token: Column, alphabet: str) -> Column:
    """The p-value of all tests together, that ``token`` is drawn at random from ``alphabet``."""
    n, k = F.length(token).cast("double"), float(len(alphabet))
    counts = F.transform(F.array(*[F.lit(c) for c in alphabet]), lambda c: (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    chi, free = squares * k / n - n, k - 1
    # The cube root of a chi-squared figure is close to normal.
    uneven = _chance_above((F.cbrt(chi / free) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)

    halves = F.translate(token, alphabet, "0" * (len(alphabet) // 2) + "1" * (len(alphabet) - len(alphabet) // 2))
    high = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    changes = sum((F.length(halves) - F.length(F.replace(halves, F.lit(pair), F.lit("")))) / 2 for pair in ("01", "10"))
    mean = F.lit(2.0) * high * (n - high) / n
    spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(0.01)))
    runs = F.lit(2.0) * _chance_above(F.abs(changes - mean) / spread)

    values = F.transform(F.split(token, ""), lambda c: F.call_function("locate", c, F.lit(alphabet)).cast("double"))
    tests = [uneven, runs, _serial(values, n)]
    if set(alphabet.lower()) == set(LOWER):
        vowels = n - F.length(F.translate(F.lower(token), VOWELS, ""))
        share = len(VOWELS) / len(LOWER)
        tests.append(F.lit(2.0) * _chance_above(F.abs(vowels - n * share) / F.sqrt(n * share * (1 - share))))
    return F.least(F.lit(1.0), F.lit(float(len(tests))) * F.least(*tests))


def _serial(values: Column, n: Column) -> Column:
    """The p-value of the correlation between each value and the next."""
    sums = F.aggregate(
        values, F.struct(*[F.lit(0.0).alias(c) for c in ("last", "sum", "squares", "products")]),
        lambda s, v: F.struct(v.alias("last"), (s["sum"] + v).alias("sum"), (s["squares"] + v * v).alias("squares"), (s["products"] + s["last"] * v).alias("products")),
        lambda s: F.struct((s["squares"] - s["sum"] * s["sum"] / n).alias("spread"), (s["products"] - s["sum"] * s["sum"] / n).alias("shared")),
    )
    correlation = F.when(sums["spread"] > 0, sums["shared"] / F.greatest(sums["spread"], F.lit(1e-9))).otherwise(F.lit(1.0))
    return F.lit(2.0) * _chance_above(F.abs(correlation + 1 / n) * F.sqrt(n))


def _tested(token: Column) -> Column:
    """The encoding a token seems to be in and its p-value; null for words that are joined by hyphens or slashes."""
    lowered = F.lower(token)
    one_case = (lowered == token) | (F.upper(token) == token)
    of = lambda text, symbols: F.regexp_like(text, F.lit(f"^[{symbols}]+$"))
    result = lambda name, text: F.struct(F.lit(list(ENCODINGS).index(name)).alias("encoding"), randomness(text, ENCODINGS[name]).alias("p"))
    return (
        F.when(of(token, "0-9"), result("digits", token))
        .when(of(token, "A-Za-z"), F.when(one_case, result("letters", lowered)).otherwise(result("mixed letters", token)))
        .when(~F.regexp_like(token, F.lit("[0-9]")) | ~F.regexp_like(token, F.lit("[A-Za-z]")), F.lit(None))
        .when(one_case & of(lowered, "0-9a-f"), result("hex", lowered))
        .when(one_case & of(lowered, "0-9a-z"), result("base36", lowered)).otherwise(result("base64", F.translate(token, "-_", "+/")))
    )


def _length_class(length: Column) -> Column:
    return F.floor(F.log2(length)).cast("int")


def accepted_steps(tokens: DataFrame, rate: float) -> dict[tuple[int, int], int]:
    """Per encoding and length class of ``tokens`` (encoding, length_class, step): up to which step p-values count as random.

    Other tokens hardly get a p-value above a half, so those above tell how many
    random ones there are, and with them how many lie above any lower p-value.
    What lies there beyond these, and beyond chance, are false alarms; the lowest
    p-value is taken that keeps them to ``rate`` of the reported tokens. At most a row for each
    of 31 lengths and 6 encodings comes back, whatever the corpus.
    """
    steps = tokens.groupBy("encoding", "length_class", "step").count()
    group = Window.partitionBy("encoding", "length_class")
    # The least of three p-values, times three, is above p with this chance.
    above = lambda p: F.pow(1 - p / 3, F.lit(3.0))
    counted = steps.withColumns({
        "reported": F.sum("count").over(group.orderBy("step")),
        "random": F.sum(F.when(F.col("step") < 4, F.col("count")).otherwise(0)).over(group) / above(F.lit(0.5)),
    })
    lowest = F.pow(F.lit(2.0), -(F.col("step") + 1) / 4)
    false = F.col("reported") - F.col("random") * above(lowest) - F.sqrt("reported")
    passing = counted.where((F.col("step") <= LAST_STEP) & (false <= rate * F.col("reported")))
    return {(r.encoding, r.length_class): r.step for r in passing.groupBy("encoding", "length_class").agg(F.max("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, kind, end) in code points, end exclusive.

    Spans are in the order of their start, then of kind: assign, access, hex,
    random. A random one never overlaps another kind. Null and empty texts have
    none. Repeated rows are each scanned.
    """
    text = text_or_empty()
    tested = F.transform(_spans(text, TOKEN, "random"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _tested(s["text"]).alias("test")))
    base = F.transform(base_spans(text), lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    scanned = checkpointed(docs.select("doc_id", base.alias("base"), F.filter(tested, lambda s: s["test"].isNotNull()).alias("tokens")))

    step = lambda p: F.least(F.floor(-F.log2(F.greatest(p, F.lit(1e-30))) * 4), F.lit(STEPS)).cast("int")
    every = scanned.select(F.explode("tokens").alias("t")).select(
        "t.test.encoding", _length_class(F.col("t.end") - F.col("t.start")).alias("length_class"), step(F.col("t.test.p")).alias("step")
    )
    limits = accepted_steps(every, rate)
    upto = F.array(*[F.array(*[F.lit(limits.get((e, c), -1)) for c in range(32)]) for e in range(len(ENCODINGS))])
    random = lambda s: (step(s["test"]["p"]) <= F.get(F.get(upto, s["test"]["encoding"]), _length_class(s["end"] - s["start"]))) & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])
    )
    added = F.transform(F.filter("tokens", random), lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("random")).alias("rank"), s["end"].alias("end")))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return scanned.select("doc_id", F.transform(
        F.array_sort(F.concat("base", added)), lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["rank"]).alias("kind"), s["end"].alias("end"))
    ).alias("spans"))
