"""I-Match fingerprints: which documents share their telling words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import documents, stage, text_or_empty

SLOTS = 1 << 20
SUBSET_SHIFT = 58  # the top 6 bits of a term's hash deal it to one of 64 subsets
FEW_TERMS = 8


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    return F.transform(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), lambda word: F.xxhash64(word))


def lexicon(docs: DataFrame, least: float, most: float) -> DataFrame:
    """One row with the column bits: the terms whose inverse document frequency is in a band.

    A term belongs if it occurs in at least `least` and at most `most` of the
    documents, both shares. Terms are counted over all documents, in 2^20
    slots by hash, and the lexicon is one bit a slot in an array of longs. So
    it takes 128 KB however many words the corpus has.
    """
    slots = F.array_distinct(F.transform(terms(text_or_empty()), lambda term: term.bitwiseAND(F.lit(SLOTS - 1))))
    counts = stage(docs.select(F.explode(slots).alias("slot")).groupBy("slot").agg(F.count("*").alias("n")), "term-counts")
    total = docs.count()
    chosen = counts.filter(F.col("n").between(least * total, most * total))
    word = F.shiftright("slot", 6)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = chosen.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = docs.sparkSession.range(SLOTS // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    ordered = F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return stage(words.agg(F.transform(ordered, lambda w: w["bits"]).alias("bits")), "lexicon")


def signature(text: Column, bits: Column) -> Column:
    """The text's telling terms, one for each of 64 random subsets of the lexicon.

    Terms outside the lexicon drop out, unless fewer than 8 are left; then all
    terms count. The others are sorted by hash, which also orders each
    subset at random. Of a subset, only its smallest leading part that holds
    a term of the text is hashed, so that a long and a short text both keep
    part of their signature when some words change.
    """
    found = terms(text)
    known = F.filter(found, lambda term: F.shiftrightunsigned(
        F.get(bits, F.shiftright(term.bitwiseAND(F.lit(SLOTS - 1)), 6).cast("int")), 0).bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), term.bitwiseAND(F.lit(63)).cast("int"))) != 0)
    return F.sort_array(F.when(F.size(known) < FEW_TERMS, found).otherwise(known))


def leading(ordered: Column) -> Column:
    """The first of the sorted terms in each subset."""
    subset = lambda term: F.shiftrightunsigned(term, SUBSET_SHIFT)
    return F.filter(ordered, lambda term, i: (i == 0) | (subset(term) != subset(F.get(ordered, i - 1))))


def likeness(a: Column, b: Column) -> Column:
    """The share of the subsets used by either signature in which both agree."""
    subsets = lambda s: F.transform(s, lambda term: F.shiftrightunsigned(term, SUBSET_SHIFT))
    used = F.size(F.array_union(subsets(a), subsets(b)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(sign: Column) -> Column:
    return F.array_join(F.transform(sign, lambda term: F.lower(F.lpad(F.hex(F.shiftrightunsigned(term, 32)), 8, "0"))), "")


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row with `next`, a struct of the given columns of the next row by doc_id.

    The last row is followed by the first. Rows are dealt to ranges of doc_id,
    each range also gets the first row of the next one, and the search for the
    next row stays within a range; no task sees all rows. Null ids come last.
    """
    session = docs.sparkSession
    ranges = int(session.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges)], 100 * ranges), F.min("doc_id")).first()
    starts = sorted({*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])})
    block = F.size(F.filter(F.lit(starts).cast("array<bigint>"), lambda s: s <= F.col("doc_id"))) if starts else F.lit(0)
    block = F.when(F.col("doc_id").isNull(), len(starts)).otherwise(block)
    own = docs.withColumn("block", block).withColumn("guest", F.lit(False))
    guests = own.filter(F.col("doc_id").isin(starts) if starts else F.lit(True)).withColumn("guest", F.lit(True))
    guests = guests.withColumn("block", F.when(F.col("block") <= 1, len(starts)).otherwise(F.col("block") - 1))
    order = Window.partitionBy("block").orderBy("guest", F.col("doc_id").asc_nulls_last(), *[c for c in columns if c != "doc_id"])
    return own.union(guests).withColumn("next", F.lead(F.struct(*columns)).over(order)).filter("not guest").drop("block", "guest")


def match(docs: DataFrame, least: float = 0.001, most: float = 0.2) -> DataFrame:
    """The I-Match fingerprint of every document and of an edited form of it.

    The edited form has the last half of the text (rounded down) replaced by
    the first as many characters of the next document by doc_id. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: how like the fingerprint is to the edited
    text's and to the next document's. Null texts count as empty, equal texts
    have equal fingerprints, and texts without words have an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    bits = lexicon(docs, least, most)
    signed = texts.join(F.broadcast(bits)).withColumn("terms", signature(F.col("text"), F.col("bits"))).drop("bits")
    signed = signed.select("doc_id", "text", leading(F.col("terms")).alias("sign"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    paired = with_next(signed, "text", "sign").withColumn("edited", edited)
    paired = paired.join(F.broadcast(bits)).withColumn("terms", signature(F.col("edited"), F.col("bits"))).drop("bits")
    paired = paired.withColumn("edited_sign", leading(F.col("terms")))
    return paired.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sign")).alias("fingerprint"), as_text(F.col("edited_sign")).alias("edited_fingerprint"),
        likeness(F.col("sign"), F.col("edited_sign")).alias("near_edited"), likeness(F.col("sign"), F.col("next.sign")).alias("near_next"))


def telling_words(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, held against its edited form and the next document."""
    return match(documents(spark, folder))
