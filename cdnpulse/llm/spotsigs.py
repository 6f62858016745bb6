"""Document fingerprints from the words that follow common words.

Articles and the like occur all over running text but hardly in menus and other
page furniture.  The content words after each such anchor form a chain, and the
distinct chains of a text, hashed, are its signatures.  Where anchors are rare
for a text's length, chains begin at every content word, so that one shared
sentence never stands for a whole text.  Texts are compared by
the Jaccard likeness of their signatures; sets of too different length cannot
be alike, so they are never compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words after which a chain begins.
ANCHORS = ["a", "an", "the", "is", "was", "to", "un", "une", "le", "les", "est", "der", "die", "das", "ist", "ein",
           "el", "los", "es", "una"]
#: Further common words, which are no content words either.
COMMON = ["and", "of", "in", "for", "it", "that", "et", "en", "que", "du", "und", "den", "von", "zu", "y", "de", "la"]
CHAIN_WORDS = 2
#: A text has few chains if it has fewer than so many and one more for each so many words.
LEAST_CHAINS, WORDS_PER_CHAIN = 3, 20
GAP = "  "  # between words, so that neighbouring words never share a blank


def signatures(text: Column) -> Column:
    """Sorted distinct 32-bit signatures of a whole text.  A text with few chains
    for its length has those of all its content words too; a null text counts as
    empty."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", GAP), F.lit(" "))
    content = F.regexp_replace(words, f"(?<= )(?:{'|'.join(COMMON)}) {{1,2}}", "")
    parts = F.split(content, f" (?:{'|'.join(ANCHORS)}) ")
    chains = F.transform(F.slice(parts, 2, 1 << 30), lambda p: F.substring_index(F.ltrim(p), GAP, CHAIN_WORDS))
    chains = F.filter(chains, lambda c: c != "")
    each = F.split(F.trim(words), GAP)
    few = F.size(chains) < LEAST_CHAINS + F.size(each) / WORDS_PER_CHAIN
    hashed = F.transform(F.when(few, F.concat(chains, _content_chains(each))).otherwise(chains), lambda c: F.hash(F.rtrim(c)))
    return F.array_sort(F.array_distinct(hashed))


def _content_chains(words: Column) -> Column:
    """Each content word with the next one; the last stands alone.  If all words
    are common ones, they count as content."""
    content = F.filter(words, lambda w: ~w.isin(*ANCHORS, *COMMON))
    content = F.when(F.size(content) > 0, content).otherwise(words)
    return F.zip_with(content, F.slice(content, 2, 1 << 30), lambda a, b: F.concat_ws(GAP, a, b))


def as_fingerprint(found: Column) -> Column:
    """Signatures as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda s: F.lpad(
        F.hex(F.pmod(s.cast("long"), F.lit(1 << 32))), 8, "0")), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two signature arrays, or 0 without comparing them
    where their lengths alone rule out ``at_least``."""
    shared = F.size(F.array_intersect(a, b))
    jaccard = shared / (F.size(a) + F.size(b) - shared)
    return F.when(F.least(F.size(a), F.size(b)) < at_least * F.greatest(F.size(a), F.size(b)), F.lit(0.0)).otherwise(jaccard)


def length_partition(length: Column, at_least: float) -> Column:
    """Partition of a set length.  Sets alike by ``at_least`` lie in the same
    partition or in neighbouring ones."""
    return F.floor(F.log(length) / math.log(1 / at_least) + 1e-9).cast("int")


def similar_pairs(fingerprints: DataFrame, at_least: float = 0.75) -> DataFrame:
    """``left_id, right_id, likeness`` of all classes of equal signatures that
    are alike, from rows ``id, signatures``; a class goes by its smallest id.

    Classes meet through the first signatures of their sets, of which two alike
    sets share one, within the same or the next length partition."""
    classes = fingerprints.groupBy("signatures").agg(F.min("id").alias("id"))
    size = F.size("signatures")
    keyed = classes.withColumn("part", length_partition(size, at_least)).withColumn(
        "key", F.explode(F.slice("signatures", F.lit(1), size - F.ceil(size * at_least - 1e-9).cast("int") + 1)))
    left = keyed.select(F.col("id").alias("left_id"), F.col("signatures").alias("a"), "key", F.col("part"))
    right = keyed.select(F.col("id").alias("right_id"), F.col("signatures").alias("b"), "key",
                         F.explode(F.array(F.col("part"), F.col("part") - 1)).alias("part"), F.col("part").alias("own"))
    # Pairs within one partition meet once, with the smaller id on the left.
    pairs = left.join(right, ["key", "part"]).where(
        (F.col("own") > F.col("part")) | (F.col("left_id") < F.col("right_id")))
    alike = pairs.withColumn("likeness", likeness(F.col("a"), F.col("b"), at_least)).where(F.col("likeness") >= at_least)
    return alike.select("left_id", "right_id", "likeness").distinct()


def with_next(rows: DataFrame, order: str, tie: Column, columns: list[str], parts: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the value in the next row by falling ``order``;
    the last row is followed by the first.

    Rows are dealt into ranges of ``order`` (a whole number; null comes last)
    and each range is walked on its own.  The highest row of a range also visits
    the range above, where it follows the lowest row; only the ranges' bounds
    reach Spark's driver."""
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("_at", F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63))))
    cuts = keyed.agg(F.percentile_approx("_at", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0]
    cuts = sorted(set(cuts or []))
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("_at"))) if cuts else F.lit(0)
    keyed = keyed.withColumn("_range", bucket)
    highest = {r["_range"]: r["top"] for r in keyed.groupBy("_range").agg(F.max("_at").alias("top")).collect()}
    ranges = sorted(highest)
    above = dict(zip(ranges, ranges[1:] + ranges[:1]))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    visits = F.array(own)
    if ranges:
        top = F.create_map(*[F.lit(v) for r in ranges for v in (r, highest[r])])[F.col("_range")]
        host = F.create_map(*[F.lit(v) for r in ranges for v in (r, above[r])])[F.col("_range")]
        visits = F.when(F.col("_at") == top, F.array(own, F.struct(host.alias("range"), F.lit(True).alias("guest")))).otherwise(visits)
    placed = keyed.withColumn("_visit", F.explode(visits))
    walk = Window.partitionBy("_visit.range").orderBy("_visit.guest", F.desc("_at"), tie)
    found = placed.select("*", *[F.lead(c).over(walk).alias(f"next_{c}") for c in columns])
    return found.where(~F.col("_visit.guest")).drop("_at", "_range", "_visit")


def halfway_edit(text: Column, donor: Column) -> Column:
    """``text`` with its last half replaced by as much of the start of ``donor``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(donor, F.lit(1), half))
