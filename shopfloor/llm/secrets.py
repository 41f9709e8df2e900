"""Secrets in texts: known forms, and strings that look too random to be words.

Everything here is built from Spark's own expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known forms: the pattern and the least length of the value. The length of an assigned
# value is checked after matching, as a short value still ends the search at its place.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 12
# Quicker searches that hit wherever the full pattern can.
ASSIGN_HINT = r"[pPsStTaA](?:(?i)assw|ecret|oken|pi_?key)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
BASE_KINDS = ("assign", "access", "hex")

# Strings tested for randomness: long runs of letters, digits and joiners.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# The first encoding that a string fits is the one it is tested against.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"^[A-Za-z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"", "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
)
# Tolerated share of random strings among those dismissed as ordinary, kept within each band of lengths.
LOST_SHARE = 0.01
LENGTH_BANDS = (20, 28, 40, 64)
PLACEHOLDER = "[secret]"

SPANS = "array<struct<start:int,end:int,hit:string>>"


def located(text: Column, pattern: str, hint: str | None = None) -> Column:
    """All matches of ``pattern`` with their places in code points, leftmost and not overlapping.

    The text between matches gives the distances. Texts in which ``hint`` (a quicker
    pattern, by default the same) finds nothing cost that one search.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit")))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], found)).alias("found"))

    none = F.array().cast(SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(hint or pattern), found).otherwise(none)


def _kind(spans: Column, kind: str, order: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(order).alias("order"), s["end"], F.lit(kind).alias("kind")))


def base_spans(text: Column) -> Column:
    """Spans ``(start, order, end, kind)`` of the known forms, sorted by start, then kind."""
    assigned = F.filter(located(text, ASSIGN, ASSIGN_HINT), lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= ASSIGN_LENGTH)
    spans = (assigned, located(text, ACCESS), located(text, HEX))
    return F.sort_array(F.concat(*(_kind(s, kind, i) for i, (kind, s) in enumerate(zip(BASE_KINDS, spans, strict=True)))))


def _kind_of(symbol: str) -> str:
    return "0" if symbol.isdigit() else "A" if symbol.isupper() else "a" if symbol.islower() else "+"


def _tail(z: Column) -> Column:
    """Minus the logarithm of the chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return F.log1p(F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(300.0))))


def randomness(token: Column) -> Column:
    """The chance that a random string of the same encoding and length looks as orderly.

    It is about evenly spread from 0 to 1 for random strings and near 0 for words, names and
    numbers. Three tests on the string's characters give one chance each, which Fisher's
    method combines: chi-squared for the even use of the encoding's alphabet, the number of
    runs of one kind of character (digits, capitals, small letters), and the correlation of
    neighbours by their places in the alphabet.
    """
    encoding = F.lit(None)
    for pattern, letters in reversed(ENCODINGS):
        kinds = "".join(map(_kind_of, letters))
        shares = [kinds.count(kind) / len(kinds) for kind in set(kinds)]
        facts = F.struct(
            F.lit(letters).alias("letters"), F.lit(float(len(letters))).alias("k"),
            F.lit(sum(s**2 for s in shares)).alias("two"), F.lit(sum(s**3 for s in shares)).alias("three"),
        )
        encoding = F.when(token.rlike(pattern), facts).otherwise(encoding)
    every = ENCODINGS[-1][1]
    plain = F.translate(token, "-_", "+/")
    kinds = F.translate(plain, every, "".join(map(_kind_of, every)))
    base = F.struct(plain.alias("t"), encoding.alias("e"), F.length(token).cast("double").alias("n"), F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")).alias("runs"))

    def tests(x: Column) -> Column:
        letters, k, n, two, three = x["e"]["letters"], x["e"]["k"], x["n"], x["e"]["two"], x["e"]["three"]
        total = lambda items: F.aggregate(items, F.lit(0.0), lambda a, b: a + b)
        used = F.transform(F.split(letters, ""), lambda c: n - F.length(F.replace(x["t"], c, F.lit(""))))
        uneven = total(F.transform(used, lambda c: c * c)) * k / n - n
        uneven_z = (uneven - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        # Neighbours of one kind: their expected number and variance follow from the kinds' shares.
        alike_z = (n - x["runs"] - (n - 1) * two) / F.sqrt((n - 1) * (two - two * two) + 2 * (n - 2) * (three - two * two))
        place = F.transform(F.split(x["t"], ""), lambda c: F.instr(letters, c) - (k + 1) / 2)
        products = F.zip_with(F.slice(place, 1, F.size(place) - 1), F.slice(place, 2, F.size(place) - 1), lambda a, b: a * b)
        serial_z = F.abs(total(products)) / ((k * k - 1) / 12 * F.sqrt(n - 1))
        joint = _tail(uneven_z) + F.when(two < 1, _tail(alike_z)).otherwise(0.0) + F.greatest(_tail(serial_z) - math.log(2), F.lit(0.0))
        return F.exp(-joint) * (1 + joint + joint * joint / 2)

    return F.transform(F.array(base), tests)[0]


def candidates(text: Column, base: Column) -> Column:
    """Strings outside the known forms, as ``(start, end, band, chance)``; see ``randomness``."""
    band = lambda s: sum((F.length(s["hit"]) >= low).cast("int") for low in LENGTH_BANDS)
    # Bound as an array's only element, the known forms are found once a text, not once a string.
    new = lambda known: F.filter(located(text, CANDIDATE), lambda s: ~F.exists(known, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])))
    tested = lambda s: F.struct(s["start"], s["end"], band(s).alias("band"), randomness(s["hit"]).alias("chance"))
    return F.transform(F.transform(F.array(base), new)[0], tested)


def chance_limits(docs: DataFrame, text_col: str = "text", lost_share: float = LOST_SHARE) -> dict[int, float]:
    """Per band of lengths, the largest chance at which a string is dismissed as ordinary.

    Benjamini and Hochberg's rule over all strings of the table: among those dismissed, at
    most ``lost_share`` are expected to be random. It works on counts in 400 steps of the
    chance's logarithm, so only those few rows reach the driver.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    step = F.least(F.floor(-F.log10(F.greatest("c.chance", F.lit(1e-20))) * 20), F.lit(399)).cast("int")
    tested = docs.select(text.alias("t"), base_spans(text).alias("base")).select(F.explode(candidates(F.col("t"), F.col("base"))).alias("c"))
    counts = tested.groupBy("c.band", step.alias("step")).count().collect()
    limits = {}
    for band in {r["band"] for r in counts}:
        steps = {r["step"]: r["count"] for r in counts if r["band"] == band}
        total, dismissed, limits[band] = sum(steps.values()), 0, 0.0
        for at in sorted(steps, reverse=True):
            dismissed += steps[at]
            if total * 10 ** (-at / 20) <= lost_share * dismissed:
                limits[band] = 10 ** (-at / 20)
    return limits


def secret_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as the column ``row``, with ``base`` and ``spans``: the known forms, and all secrets.

    Both hold ``(start, order, end, kind)`` in code points, end exclusive, sorted by start
    and kind. Random strings that a known form already covers are not added again. Null and
    empty texts have no spans. An empty table gives no rows.
    """
    limits = chance_limits(docs, text_col)
    found = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    found = found.select("row", base_spans(F.col("t")).alias("base"), F.col("t"))
    found = found.select("row", "base", candidates(F.col("t"), F.col("base")).alias("tested"))
    random = F.filter("tested", lambda c: _reported(c, limits))
    added = F.transform(random, lambda c: F.struct(c["start"], F.lit(len(BASE_KINDS)).alias("order"), c["end"], F.lit("random").alias("kind")))
    return found.select("row", "base", F.sort_array(F.concat("base", added)).alias("spans"))


def _reported(c: Column, limits: dict[int, float]) -> Column:
    result = F.lit(False)
    for band, limit in limits.items():
        result = result | ((c["band"] == band) & (c["chance"] > limit))
    return result


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """``docs`` with each secret in the text replaced by a placeholder; all rows stay.

    ``length_col`` names a column that holds the text's length and is brought up to date.
    """
    def cut(state: Column, span: Column) -> Column:
        more = F.when(
            span["start"] >= state["at"],
            F.concat(state["out"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(PLACEHOLDER))),
        ).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.alias("out"))

    text = F.col("row")[text_col]
    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), cut, rest)
    rows = secret_spans(docs, text_col).select("row", F.when(F.size("spans") > 0, clean).otherwise(text).alias("clean"))
    new = {text_col: F.col("clean")}
    if length_col:
        new[length_col] = F.when(F.col("clean").eqNullSafe(text), F.col("row")[length_col]).otherwise(F.length("clean").cast(docs.schema[length_col].dataType))
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every row of ``documents``, by their places."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(count, BASE_KINDS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
