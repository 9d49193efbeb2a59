"""Find secrets: credential patterns, and strings that look like random keys.

Patterns find assignments, access keys and hexadecimal keys. Beyond them,
every long run of key characters that mixes letters and digits is tested for randomness
over the alphabet of its encoding: are all symbols equally frequent
(chi-squared), do low and high symbols alternate as by chance (runs), and are
neighbours uncorrelated? What text or a naming scheme produced fails. The
Benjamini-Hochberg procedure, applied over all documents within each range of
lengths, limits how many truly random strings are set aside as text.

Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the narrowest on: the pattern of a string in it, and its alphabet.
ENCODINGS = (
    ("[0-9a-f]+", _DIGITS + _LOWER[:6]),
    ("[0-9A-F]+", _DIGITS + _LOWER[:6].upper()),
    ("[A-Z2-7]+", _LOWER.upper() + "234567"),
    ("[0-9a-z]+", _DIGITS + _LOWER),
    ("[0-9A-Z]+", _DIGITS + _LOWER.upper()),
    ("[0-9A-Za-z]+", _DIGITS + _LOWER.upper() + _LOWER),
    ("[0-9A-Za-z+/]+", _LOWER.upper() + _LOWER + _DIGITS + "+/"),
    (".+", _LOWER.upper() + _LOWER + _DIGITS + "-_"),
)
#: Share of random strings among those set aside as text, at most.
FALSE_DISCOVERY_RATE = 0.05
#: Lengths up to each bound are judged together, and all longer ones.
LENGTH_BOUNDS = (23, 31, 47, 95)
#: P-values are counted in steps of this size in their decimal logarithm, down to the last step.
STEP, STEPS = 0.1, 300


def _matches(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points.

    The text between the matches and the matches themselves alternate, so a
    running sum of their lengths gives the positions.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    order = F.lit(KINDS.index(kind))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,value:string>>")
    steps = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(done: Column, item: Column) -> Column:
        start = done["at"] + item["gap"]
        end = start + F.coalesce(F.length(item["value"]), F.lit(0))
        span = F.struct(start.alias("start"), order.alias("place"), end.alias("end"), F.lit(kind).alias("kind"), item["value"].alias("value"))
        wanted = item["value"].isNotNull() if keep is None else item["value"].isNotNull() & keep(item["value"])
        return F.struct(end.alias("at"), F.when(wanted, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, by a rational approximation good to 1e-7."""

    def tail(x: Column) -> Column:
        return _let(
            1 / (1 + 0.3275911 * x),
            lambda t: t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))),
        ) * F.exp(-x * x) / 2

    return _let(z, lambda z: _let(
        _let(F.abs(z) / F.sqrt(F.lit(2.0)), tail), lambda p: F.when(z < 0, 1 - p).otherwise(p)
    ))


def _tests(s: Column) -> Column:
    """The smallest p-value of the three tests; ``s`` has value, n, k (size of the alphabet) and places in it."""
    n, k, places = s["n"], s["k"], s["places"]
    squares = F.aggregate(F.array_distinct(places), F.lit(0.0), lambda total, p: total + F.pow(F.size(F.filter(places, lambda q: q == p)), F.lit(2.0)))
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
    # Each place with the one after it, both counted from the middle of the alphabet.
    middle = (k + 1) / 2
    pairs = F.zip_with(
        F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1),
        lambda a, b: F.struct((a - middle).alias("a"), (b - middle).alias("b")),
    )
    related = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"]) * 12 / (k * k - 1) / F.sqrt(n - 1)
    runs = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0))) + 1
    high = F.size(F.filter(places, lambda p: p > middle)).cast("double")
    expected = F.struct(runs.alias("runs"), (2 * high * (n - high) / n + 1).alias("mean"))
    uneven_runs = _let(expected, lambda e: F.abs(e["runs"] - e["mean"]) / F.sqrt(F.greatest((e["mean"] - 1) * (e["mean"] - 2) / (n - 1), F.lit(0.25))))
    return F.least(_upper_tail(uneven), 2 * _upper_tail(uneven_runs), 2 * _upper_tail(F.abs(related)))


def randomness(value: Column) -> Column:
    """P-value of the hypothesis that ``value``, of 20 characters or more, is
    random over the alphabet of the narrowest encoding that fits it."""
    alphabet = F.lit(None).cast("string")
    for pattern, symbols in reversed(ENCODINGS):
        alphabet = F.when(value.rlike(f"^{pattern}$"), symbols).otherwise(alphabet)
    measured = _let(alphabet, lambda symbols: F.struct(
        F.length(value).cast("double").alias("n"), F.length(symbols).cast("double").alias("k"),
        F.transform(F.split(value, ""), lambda c: F.instr(symbols, c)).alias("places"),
    ))
    return F.least(F.lit(1.0), 3 * _let(measured, _tests))


def _band(value: Column) -> Column:
    return sum(((F.length(value) > bound).cast("int") for bound in LENGTH_BOUNDS), F.lit(0))


def _step(p: Column) -> Column:
    return F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) / STEP), F.lit(STEPS)).cast("int")


def _candidates(text: Column) -> Column:
    return _matches(text, CANDIDATE, "random", lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]"))


def learn_limits(docs: DataFrame) -> dict[int, int]:
    """For each range of lengths the p-value step from which on a string counts as text.

    Reads all texts of ``docs``; the result has one entry for a range at most.
    """
    strings = docs.select(F.explode(_candidates(F.col("text").cast("string"))).alias("span")).select("span.value")
    counts = (
        strings.select(_band(F.col("value")).alias("band"), _step(randomness(F.col("value"))).alias("step"))
        .groupBy("band", "step").count().collect()
    )
    limits = {}
    for band in {row.band for row in counts}:
        steps = {row.step: row["count"] for row in counts if row.band == band}
        total, so_far = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):  # from the smallest p-values up
            so_far += steps[step]
            if 10 ** (-step * STEP) <= FALSE_DISCOVERY_RATE * so_far / total:
                limits[band] = step
    return limits


def with_secrets(docs: DataFrame, limits: dict[int, int]) -> DataFrame:
    """Add the array column found to ``docs``: spans of secrets in text, sorted
    by start, each with start, place, end, kind and value.

    Positions count code points from 0; end is exclusive. Spans of the patterns
    are all kept; random strings are added where they overlap none of those. A
    null text has no spans. An older column found is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    fixed = F.concat(
        _matches(text, ASSIGN, "assign", lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6),
        _matches(text, ACCESS, "access", lambda v: F.length(v) >= 20),
        _matches(text, HEX, "hex"),
    )

    def is_random(span: Column) -> Column:
        apart = ~F.exists("found", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
        text_from = F.lit(STEPS + 1)
        for band, step in limits.items():
            text_from = F.when(_band(span["value"]) == band, step).otherwise(text_from)
        return apart & (_step(randomness(span["value"])) < text_from)

    found = docs.withColumn("found", fixed).withColumn("_strings", _candidates(text))
    return found.withColumn("found", F.array_sort(F.concat("found", F.filter("_strings", is_random)))).drop("_strings")


def digest(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in text replaced by ``mark``; overlapping spans become one.

    All rows and columns stay; n_chars, if there, is brought up to date where
    the text changes. Null texts stay null.
    """
    limits = learn_limits(docs)
    text = F.col("text")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when((span["start"] >= done["at"]), F.concat(done["parts"], F.array(part))).otherwise(done["parts"]).alias("parts"),
        )

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    spans = F.col("found")
    kept = [F.col(c).alias(f"{c}_") if c == "found" else F.col(c) for c in docs.columns]
    out = with_secrets(docs.select(*kept), limits)
    changed = F.size(spans) > 0
    out = out.withColumn("text", F.when(changed, F.aggregate(spans, begin, step, finish)).otherwise(text))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.select(*(F.col("found_").alias(c) if c == "found" else F.col(c) for c in docs.columns))


def redact_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in ``docs``; ``folder`` is not read."""
    return redact_secrets(docs)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = with_secrets(docs, learn_limits(docs))
    fixed = F.filter("found", lambda s: s["kind"] != "random")
    counts = [F.expr(f"size(filter(found, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(digest(fixed), 256).alias("base_sha256"), digest(F.col("found")).alias("spans"))
