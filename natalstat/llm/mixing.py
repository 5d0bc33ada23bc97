"""Mixing sources to target weights by entropy balancing.

A document's rate says how often the mix takes it. Among all rates up to the largest allowed that give
each source its target number of words, entropy balancing picks those closest to one in relative entropy,
summed over documents. The solution tilts every document exponentially: its rate is ``exp`` of its
source's multiplier times its words, so a source that is to shrink gives up long documents first, and one
that is to grow repeats them first. The multipliers solve a convex dual problem, one equation a source, by
Newton steps, each of which sums words and slopes over all documents. Documents of equal length in a source
have equal terms, so the sums run over the numbers of documents by length.

Rates become whole copies: every document gets its rate's whole part, and what is left of the rate is its
chance of one copy more. These copies go to documents in the order of a hash divided by that chance, until
the source's words come nearest to its target. The place where that stops is found from sums over ever
finer ranges, so no source, however large, is sorted or gathered in one task. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstat.operators.sizing import broadcast_small

MAX_COPIES = 3
_DRAW_BITS, _RANGE_BITS = 42, 14
_NEWTON_STEPS = 60
# Share of a target by which the rates' words may miss it; the last copies make up for that.
_TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(doc_id: Column, text: Column) -> Column:
    """A fixed place for each document between 0 and 2**42; repeated rows share it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - _DRAW_BITS)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)``: the words each source is to give.

    Sources in code point order, null last, take the weights in turn and share the total size by
    them. None gets more than ``most`` times its size; the rest shares what is left over by weight.
    There is one row a source, so the windows over all of them stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    full = F.col("source_size") * most
    # The sources that fill up first come first.
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(full).over(before), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("filled", full / F.col("weight") <= F.col("level"))
        .withColumn("level", F.max(F.when(~F.col("filled"), F.col("level"))).over(all_rows))
        .select("source", "source_size", F.when(F.col("filled"), full.cast("double")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def multipliers(sizes: DataFrame, sources: DataFrame, most: int = MAX_COPIES) -> DataFrame:
    """Adds ``multiplier`` to ``sources`` (``source, source_size, target``); null where nothing is to be taken.

    ``sizes`` has a row a document with ``source`` and ``size``. The root lies between zero and the
    logarithm of the target's ratio to the source's size, which is the answer for documents of one word.
    A Newton step that leaves the bounds known so far gives way to their middle.
    """
    lengths = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("documents")).checkpoint()
    edge = F.log(F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
    full = F.col("target") >= F.col("source_size") * most
    state = sources.where("source_size > 0 and target > 0").select(
        F.col("source").alias("name"), "target",
        F.least(edge, F.lit(0.0)).alias("low"), F.greatest(edge, F.lit(0.0)).alias("high"),
        F.when(full, edge).otherwise(0.0).alias("x"), full.alias("done"),
    ).checkpoint()
    # Decimals add up to the same sum in any order, so reruns agree.
    exact = lambda value: F.sum(value.cast("decimal(28,4)")).cast("double")
    words = F.col("documents") * F.col("size") * F.least(F.exp(F.col("x") * F.col("size")), F.lit(float(most)))
    free = F.col("x") * F.col("size") < F.log(F.lit(float(most)))
    x, low, high, newton = (F.col(c) for c in ("x", "low", "high", "newton"))
    for _ in range(_NEWTON_STEPS):
        if state.where("not done").isEmpty():
            break
        state = (
            lengths.join(broadcast_small(state), F.col("source").eqNullSafe(F.col("name")))
            .groupBy("name", "target", "low", "high", "x", "done")
            .agg(exact(words).alias("words"), exact(F.when(free, words * F.col("size")).otherwise(0.0)).alias("slope"))
            .withColumn("low", F.when(F.col("words") <= F.col("target"), x).otherwise(low))
            .withColumn("high", F.when(F.col("words") >= F.col("target"), x).otherwise(high))
            .withColumn("done", F.col("done") | (F.abs(F.col("words") - F.col("target")) <= _TOLERANCE * F.col("target")))
            .withColumn("newton", F.when(F.col("slope") > 0, x + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")))
            .select("name", "target", "low", "high",
                    F.when(F.col("done"), x).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("x"), "done")
            .checkpoint()
        )
    found = state.select("name", F.col("x").alias("multiplier"))
    return sources.join(broadcast_small(found), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")


def _rate(size: Column, multiplier: Column, most: int) -> Column:
    return F.least(F.coalesce(F.exp(multiplier * size), F.lit(0.0)), F.lit(float(most)))


def _whole(rate: Column) -> Column:
    # A rate that rounding errors leave just below a whole number counts as that number.
    return F.floor(rate + 1e-9)


def _place(rate: Column, hashed: Column) -> Column:
    """Where a document stands in line for one copy more, below 2**42; null if its rate is whole."""
    chance = rate - _whole(rate)
    ratio = hashed / F.lit(float(1 << _DRAW_BITS)) / chance
    return F.when(chance > 1e-9, F.floor(ratio / (ratio + 1) * (1 << _DRAW_BITS)))


def _copies(size: Column, hashed: Column, rule: str, most: int) -> Column:
    rate = _rate(size, F.col(f"{rule}multiplier"), most)
    more = F.coalesce(_place(rate, hashed) < F.col(f"{rule}below"), F.lit(False))
    return (_whole(rate) + more.cast("int")).cast("int")


def copy_rules(docs: DataFrame, targets: DataFrame | None = None, most: int = MAX_COPIES) -> tuple[DataFrame, DataFrame]:
    """The rules of a mix, one row a source, and the sizes that they come from.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``targets`` has ``source`` and ``target`` in
    words, by default those of :func:`source_targets`. A document's rate follows from its source's
    ``multiplier``; it gets one copy more than the rate's whole part if its place is before ``below``.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(F.col("doc_id"), F.col("text")).alias("draw")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if targets is None:
        sources = source_targets(sources, most=most)
    else:
        wanted = targets.select(F.col("source").alias("name"), "target")
        sources = sources.join(wanted, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0.0, ["target"])
    rules = multipliers(sizes, sources.checkpoint(), most).checkpoint()
    rule = rules.select(F.col("source").alias("name"), "multiplier")
    rate = _rate(F.col("size"), F.col("multiplier"), most)
    line = sizes.where("size > 0").join(broadcast_small(rule), F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "size", (F.col("size") * _whole(rate)).alias("given"), _place(rate, F.col("draw")).alias("place")
    ).checkpoint()
    given = line.groupBy(F.col("source").alias("name")).agg(F.sum("given").alias("given"))
    rules = (
        rules.join(broadcast_small(given), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
        .withColumn("missing", F.greatest(F.col("target") - F.coalesce("given", F.lit(0)), F.lit(0.0)))
        .withColumn("below", F.lit(0).cast("long"))
        .checkpoint()
    )
    line = line.where("place is not null")
    for bits in range(_DRAW_BITS - _RANGE_BITS, -1, -_RANGE_BITS):
        rules = _narrowed(line, rules, bits)
    return rules.select("source", "source_size", "target", "multiplier", "below"), sizes


def _narrowed(line: DataFrame, rules: DataFrame, bits: int) -> DataFrame:
    """Moves ``below`` on by whole ranges of ``2**bits`` places while their words are still missing."""
    rule = rules.select(F.col("source").alias("name"), "missing", "below")
    width = 1 << (bits + _RANGE_BITS)
    last = Window.partitionBy("name").orderBy("range")
    words = (
        line.join(broadcast_small(rule), F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("place") >= F.col("below")) & (F.col("place") < F.col("below") + width))
        .groupBy("name", "missing", F.shiftright(F.col("place"), bits).alias("range"))
        .agg(F.sum("size").alias("words"))
        .withColumn("sum", F.sum("words").over(last))
    )
    # At the last level a range is one place, which is taken if that brings the sum nearer.
    fits = F.col("sum") <= F.col("missing") if bits else F.col("sum") - F.col("words") / 2 <= F.col("missing")
    reached = words.groupBy("name").agg(
        F.max(F.when(fits, F.col("sum"))).alias("got"),
        F.coalesce(F.min(F.when(~fits, F.col("range"))), F.max("range") + 1).alias("range"),
    )
    moved = F.shiftleft(F.col("range"), bits)
    return (
        rules.join(reached, F.col("source").eqNullSafe(F.col("name")), "left")
        .select("source", "source_size", "target", "multiplier", (F.col("missing") - F.coalesce("got", F.lit(0))).alias("missing"), F.coalesce(moved, "below").alias("below"))
        .checkpoint()
    )


def mixed(docs: DataFrame, targets: DataFrame | None = None, most: int = MAX_COPIES) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    ``taken`` is the number of words the mix takes from the document, repeats counted: its size times
    its copies. A source's sum is off its target by half of what stands at one place at most: a document,
    or all rows that share id and text, which are taken alike. Null is a source of its own, documents
    without an id take part as others do, and those without words give none.
    """
    rules, sizes = copy_rules(docs, targets, most)
    rules = rules.withColumnRenamed("source", "name")
    return sizes.join(broadcast_small(rules), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("size"), F.col("draw"), "", most)).alias("taken")
    )


def repeated(docs: DataFrame, targets: DataFrame | None = None, most: int = MAX_COPIES) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their own columns."""
    rules, _ = copy_rules(docs, targets, most)
    rules = rules.select(F.struct("source", "multiplier", "below").alias("_rule"))
    copies = _copies(word_count(docs["text"]), draw(docs["doc_id"], docs["text"]), "_rule.", most)
    return docs.join(broadcast_small(rules), docs["source"].eqNullSafe(F.col("_rule.source"))).select(
        *(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(0), copies)).alias("_copy")
    ).where("_copy > 0").drop("_copy")
