"""Near-duplicate documents by SimHash, searched through the anchors of a covering code.

A fingerprint has 64 bits, of which bits 0-30 and 32-62 form two parts of 31 bits. Anchors are the
words of the perfect Hamming code of length 31: every part lies within one bit of exactly one
anchor, its home. If two fingerprints differ in at most t bits, one of their parts differs in at
most t // 2, so the second fingerprint lies within 1 + t // 2 bits of the first one's home. Every
distinct fingerprint is therefore copied to all anchors within that distance, for both parts, and
compared there with the fingerprints that have the anchor as home. No link can be missed.

An anchor with many fingerprints is divided by the anchors of the other part in the same way.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.llm.batches import slices
from natalstat.llm.components import connected_components

SEED = 42
PART_BITS = 31
# Fingerprints at one anchor above which it is divided further.
CROWDED = 20_000
_HASHES_AT_ONCE = 1 << 16


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(spans), _HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[k : k + _HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    A-Z is lower-cased; words are runs of anything but ASCII white space. A text of fewer words than
    a shingle has one, its whole word sequence; one without words, or null, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle) for part in slices(texts) for t in part], pa.int64())

    return fingerprints(text)


def _syndrome(pattern: int) -> int:
    """Exclusive or of the positions (1 to 31) of the bits set: zero for code words only."""
    out = 0
    for k in range(PART_BITS):
        if pattern >> k & 1:
            out ^= k + 1
    return out


def _to_anchors(radius: int) -> Column:
    """By syndrome, the bit patterns that lead from a part to each anchor within the radius, nearest first."""
    by_syndrome: list[list[int]] = [[] for _ in range(PART_BITS + 1)]
    for weight in range(radius + 1):
        for bits in combinations(range(PART_BITS), weight):
            pattern = sum(1 << k for k in bits)
            by_syndrome[_syndrome(pattern)].append(pattern)
    return F.from_json(F.lit(json.dumps(by_syndrome)), "array<array<int>>")


def _part(fp: Column, side: int) -> Column:
    return F.shiftrightunsigned(fp, 32 * side).bitwiseAND(2**PART_BITS - 1).cast("int")


def _patterns(part: Column, radius: int) -> Column:
    parity = F.lit(0)
    for k in range(5):
        held = sum(1 << (position - 1) for position in range(1, PART_BITS + 1) if position >> k & 1)
        parity = parity + F.shiftleft(F.bit_count(part.bitwiseAND(F.lit(held))) % 2, k)
    return _to_anchors(radius)[parity]


def _visits(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``(side, anchor, other, fp, home)``: each fingerprint at the anchors of its two parts."""
    near, far = 1 + max_bits // 2, 1 + max_bits
    sides = [
        fingerprints.select(F.lit(side).alias("side"), "fp", _part(F.col("fp"), side).alias("part"))
        .select("side", "fp", "part", F.posexplode(_patterns(F.col("part"), near)).alias("rank", "pattern"))
        .select("side", F.col("part").bitwiseXOR(F.col("pattern")).alias("anchor"), "fp", (F.col("rank") == 0).alias("home"))
        for side in (0, 1)
    ]
    visits = sides[0].unionByName(sides[1])
    crowded = visits.groupBy("side", "anchor").count().where(F.col("count") > CROWDED).select("side", "anchor").checkpoint()
    if crowded.isEmpty():
        return visits.withColumn("other", F.lit(0))
    marked = visits.join(crowded.withColumn("crowded", F.lit(True)), ["side", "anchor"], "left")
    other = F.when(F.col("side") == 0, _part(F.col("fp"), 1)).otherwise(_part(F.col("fp"), 0))
    patterns = _patterns(F.col("part"), far)
    wanted = F.when(F.col("crowded"), patterns).otherwise(F.array(F.col("part")))
    return (
        marked.withColumn("part", other)
        .select("side", "anchor", "fp", "home", "part", F.posexplode(wanted).alias("rank", "pattern"))
        # Where an anchor is not divided, this leaves zero.
        .select("side", "anchor", "fp", (F.col("home") & (F.col("rank") == 0)).alias("home"), F.col("part").bitwiseXOR(F.col("pattern")).alias("other"))
    )


def _apart(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits; signed numbers would be counted by their absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links a-b, every linked value with the least value that these links connect it to."""
    values, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    least = np.arange(len(values))
    while True:
        low = np.minimum(least[left], least[right])
        new = least.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, least[left], low)
        np.minimum.at(new, least[right], low)
        new = new[new]
        if (new == least).all():
            return values, values[least]
        least = new


def _compare(group: np.ndarray, fp: np.ndarray, home: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints of one group of which one is at home; groups are runs of equal numbers."""
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(group)])))
    small = np.repeat(sizes <= 64, sizes)
    a_group, a_fp, a_home = group[small], fp[small], home[small]
    for lag in range(1, int(sizes[sizes <= 64].max(initial=0))):
        both = (a_group[lag:] == a_group[:-lag]) & (a_home[lag:] | a_home[:-lag])
        at = np.flatnonzero(both)
        at = at[_apart(a_fp[at], a_fp[at + lag]) <= max_bits]
        if len(at):
            yield a_fp[at], a_fp[at + lag]
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64], strict=True):
        own = fp[start : start + size]
        for x in own[home[start : start + size]]:
            at = np.flatnonzero(_apart(own, x) <= max_bits)
            if len(at) > 1:
                yield np.full(len(at), x), own[at]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_bits`` of one another.

    The edges connect what the full list of pairs would, without listing each pair of a dense group.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def search(rows: np.ndarray) -> None:
            same = (rows["side"][1:] == rows["side"][:-1]) & (rows["anchor"][1:] == rows["anchor"][:-1]) & (rows["other"][1:] == rows["other"][:-1])
            group = np.concatenate(([0], np.cumsum(~same)))
            found.extend(_compare(group, rows["fp"], rows["home"], max_bits))
            if sum(len(a) for a, _ in found) > 1_000_000:
                found[:] = [_stars(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))]

        for batch in batches:
            rows = np.empty(batch.num_rows, [("side", "i4"), ("anchor", "i4"), ("other", "i4"), ("fp", "i8"), ("home", "?")])
            for name in rows.dtype.names:
                rows[name] = batch.column(name).to_numpy(zero_copy_only=False)
            if not len(rows):
                continue
            # The last group may go on in the next batch.
            last = rows[["side", "anchor", "other"]] == rows[["side", "anchor", "other"]][-1]
            cut = int(np.argmax(last))
            if cut:
                search(np.concatenate([*held, rows[:cut]]))
                held = []
            held.append(rows[cut:])
        if held:
            search(np.concatenate(held))
        if found:
            node, root = _stars(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))
            apart = node != root
            yield pa.record_batch({"a": node[apart], "b": root[apart]})

    cell = ["side", "anchor", "other"]
    return (
        _visits(fingerprints, max_bits)
        .select(*cell, "fp", "home")
        .repartition(*cell)
        .sortWithinPartitions(*cell)
        .mapInArrow(links, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the least ``doc_id`` that chains of fingerprints at most ``max_bits`` apart
    lead to. Rows without an id take part like others; a component of such rows alone has none.
    """
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")
