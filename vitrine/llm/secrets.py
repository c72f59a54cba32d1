"""Secrets in texts: fixed formats, and strings too random to be words."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.staging import documents, text_or_empty

# Formats of known kinds: name, pattern, the group whose length counts, and its least length.
FORMATS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
WINDOW = 20
# Character classes: name, pattern of a candidate, bits of entropy that a window of 20 needs.
CLASSES = [("random_hex", r"[0-9A-Fa-f]{20,}", 3.0), ("random_base64", r"[A-Za-z0-9+/_=-]{20,}", 3.7)]
# Random-looking strings that are no secrets: UUIDs, alphabets, checksums, documented examples, words joined by marks.
ALLOWED = [
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"(?i)abcdefghijklm|0123456789", r"^sha(1|256|384|512)[-_=]",
    r"EXAMPLE", r"^[A-Z]?[a-z]+([/_-][A-Z]?[a-z]+)+$",
]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of found, start and end, in characters from 0."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Each piece runs from the end of a match to the end of the next one; the last takes the rest of the text.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).*?(?:{pattern}|\\z)"), F.lit(0))

    def placed(found: Column) -> Column:
        ends = F.aggregate(F.slice(pieces, F.lit(1), F.size(found)), F.array().cast("array<int>"),
                           lambda ends, piece: F.concat(ends, F.array(F.coalesce(F.get(ends, F.size(ends) - 1), F.lit(0)) + F.length(piece))))
        return bind(ends, lambda ends: F.transform(found, lambda m, i: F.struct(
            m.alias("found"), (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"))))

    none = F.array().cast("array<struct<found:string,start:int,end:int>>")
    return bind(found, lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits, of any 20 neighbouring characters.

    The window moves one character at a time: the counts of the characters
    that enter and leave change, and with them the sum of n log n.
    """
    gain = F.array(*[F.lit((n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0)) for n in range(WINDOW + 1)])

    def slide(letters: Column, codes: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), F.size(letters)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, F.when(i >= WINDOW, i - WINDOW)), F.lit(-1))
            less = F.when(leaves >= 0, F.get(gain, F.get(state["counts"], leaves) - 1)).otherwise(0.0)
            left = F.get(state["counts"], enters) - (enters == leaves).cast("int")
            total = state["sum"] - less + F.get(gain, left)
            counts = F.transform(state["counts"], lambda n, c: n + (c == enters).cast("int") - (c == leaves).cast("int"))
            entropy = F.when(i >= WINDOW - 1, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["best"], entropy).alias("best"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: state["best"])

    characters = F.split(string, "")
    return bind(F.array_distinct(characters), lambda letters: bind(
        F.transform(characters, lambda c: (F.array_position(letters, c) - 1).cast("int")), lambda codes: slide(letters, codes)))


def find_secrets(docs: DataFrame, allowed: list[str] = ALLOWED) -> DataFrame:
    """Where each text holds secrets: doc_id and secrets, an array of kind, start and end.

    Strings of the known formats always count. Of the other long strings of a
    character class those count that have a window of high entropy, match no
    pattern of `allowed` and touch no secret found before. Places are in
    characters, the end exclusive, ordered by start and then by kind as
    listed. Null texts count as empty; every row gives one row.
    """
    kinds = [name for name, *_ in FORMATS + CLASSES]
    text = docs.select("doc_id", text_or_empty().alias("text"))

    def kind(found: Column, name: str) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kinds.index(name)).alias("order"),
                                                     s["end"].alias("end"), F.lit(name).alias("kind")))

    known = F.concat(*[kind(F.filter(spans(F.col("text"), pattern), _long_group(pattern, group, least)), name)
                       for name, pattern, group, least in FORMATS])

    def added(known: Column) -> Column:
        result = known
        for name, pattern, bits in CLASSES:
            result = bind(result, _random_strings(name, pattern, bits, allowed, kind))
        return F.sort_array(result)

    return text.select("doc_id", bind(known, added).alias("secrets"))


def _long_group(pattern: str, group: int, least: int):
    return lambda s: F.length(F.regexp_extract(s["found"], pattern, group)) >= least


def _random_strings(name: str, pattern: str, bits: float, allowed: list[str], kind):
    """Adds to the secrets found before the strings of one character class."""
    def add(before: Column) -> Column:
        def counts(s: Column) -> Column:
            apart = ~F.exists(before, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
            # A window's entropy is at most the logarithm of the number of distinct characters.
            varied = F.size(F.array_distinct(F.split(s["found"], ""))) >= math.ceil(2**bits - 1e-9)
            harmless = F.lit(False)
            for p in allowed:
                harmless = harmless | s["found"].rlike(p)
            return apart & varied & ~harmless & F.when(apart & varied, highest_entropy(s["found"]) >= bits).otherwise(False)
        return F.concat(before, kind(F.filter(spans(F.col("text"), pattern), counts), name))
    return add


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by format, all places, and a digest of those of known format."""
    found = find_secrets(documents(spark, folder))
    written = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = {name: F.size(F.filter("secrets", _is_kind(name))).cast("long").alias(f"n_{name}") for name, *_ in FORMATS}
    base = F.filter("secrets", lambda s: s["order"] < len(FORMATS))
    return found.select("doc_id", *number.values(), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def _is_kind(name: str):
    return lambda s: s["kind"] == name
