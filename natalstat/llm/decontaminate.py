"""Documents that contain items of a benchmark, found by SimHash windows and checked exactly.

Every document is read as word shingles. A window as long as an item can only resemble it if they
share a shingle, so windows are laid where a shared shingle lines up with its place in the item.
Each window and item gets a SimHash of its shingles. Fingerprints are cut into one block more than
the bits they may differ in, so any two within that radius agree on a whole block: blocks are the
join key, and no such pair is missed. What the index returns is verified by the similarity of the
two weighted shingle sets, a shingle's weight being its number of occurrences.

A text of fewer words than a shingle is one shingle, so a short item matches documents that consist of its words.

Only DataFrame functions are used. Words are runs of letters and digits, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.operators.sizing import broadcast_small

SHINGLE = 5
SIMILARITY = 0.8
# Bits in which fingerprints may differ. Sets of similarity 0.8 differ in about 10 of 64, and in
# more than 20 once in several thousand cases.
RADIUS = 20


def word_shingles(text: Column, size: int) -> Column:
    """Hashes of a text's word shingles in order: one of all its words if they are fewer than a shingle has, null without words."""
    words = F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))
    shingles = lambda h: F.when(
        F.size(h) >= size,
        F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda k: F.xxhash64(*(h[k + j] for j in range(size)))),
    ).when(F.size(h) > 0, F.array(F.xxhash64(h)))
    # An array of one gives the word hashes a name inside the expression, so they are made once.
    return F.transform(F.array(words), shingles)[0]


def _simhash(shingles: Column) -> Column:
    """64 bits, each set if it is set in over half of the hashes."""
    ones = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda b: F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int")),
    )
    bits = F.transform(ones, lambda n, b: F.when(2 * n > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y))


def _blocks(fp: Column, radius: int) -> Column:
    """The fingerprint's bits in ``radius + 1`` runs of nearly equal length."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.shiftrightunsigned(fp, a).bitwiseAND(F.lit(-1 if b - a == 64 else (1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:], strict=False)))


def _similarity(a: Column, b: Column) -> Column:
    """Sum of the lesser over sum of the greater number of occurrences, over all shingles of either."""
    values = F.array_distinct(F.concat(a, b))
    count = lambda held, value: F.size(F.filter(held, lambda h: h == value))
    total = lambda pick: F.aggregate(values, F.lit(0), lambda n, v: n + pick(count(a, v), count(b, v)))
    return total(F.least) / total(F.greatest)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle: int = SHINGLE,
    similarity: float = SIMILARITY,
    radius: int = RADIUS,
) -> DataFrame:
    """``(doc_id, item_id, first_word, similarity)``: the best window of each document for each item it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Texts that are
    null or hold no word match nothing. Rows that share an id count as one document; those without an id
    count as one where their texts are equal.
    """
    no_id = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0)
    docs = docs.select(F.struct("doc_id", no_id.alias("no_id")).alias("doc"), "text")
    items = (
        benchmark.where("item_id is not null")
        .select("item_id", word_shingles(F.col("text"), shingle).alias("item"))
        .checkpoint()
        .where("item is not null")
        .select("item_id", "item", F.size("item").alias("n"), _simhash(F.col("item")).alias("item_fp"))
        .checkpoint()
    )
    places = items.select("item_id", "n", F.posexplode("item").alias("place", "h"))
    seeds = (
        docs.select("doc", F.posexplode_outer(word_shingles(F.col("text"), shingle)).alias("at", "h"))
        .join(broadcast_small(places), "h")
        .select("doc", "item_id", "n", (F.col("at") - F.col("place")).alias("start"))
        .distinct()
        .checkpoint()
    )
    seeded = docs.join(broadcast_small(seeds.select("doc").distinct()), "doc", "left_semi")
    last = F.size("shingles") - F.col("n")
    windows = (
        seeded.select("doc", word_shingles(F.col("text"), shingle).alias("shingles"))
        .join(seeds, "doc")
        .withColumn("start", F.greatest(F.lit(0), F.least("start", last)))
        .select("doc", "item_id", "start", F.slice("shingles", F.col("start") + 1, F.col("n")).alias("window"))
        .distinct()
        .withColumn("fp", _simhash(F.col("window")))
        .checkpoint()
    )
    key = ["item_id", "block", "bits"]
    near = (
        windows.select("doc", "item_id", "start", "fp", F.posexplode(_blocks(F.col("fp"), radius)).alias("block", "bits"))
        .join(items.select("item_id", "item_fp", F.posexplode(_blocks(F.col("item_fp"), radius)).alias("block", "bits")), key)
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
        .select("doc", "item_id", "start")
        .distinct()
    )
    return (
        windows.join(near, ["doc", "item_id", "start"])
        .join(items, "item_id")
        .select("doc", "item_id", "start", _similarity(F.col("window"), F.col("item")).alias("similarity"))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc", "item_id")
        .agg(F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("first_word"), F.max("similarity").alias("similarity"))
        .select("doc.doc_id", "item_id", "first_word", "similarity")
    )
