"""Documents whose word shingles largely agree, by circulant MinHash.

A document's set holds its distinct runs of five words. Each shingle has a place among 2**32, given
by a first permutation. A second permutation, shifted around the circle by k places, gives coordinate
k of the signature: the least image of the set's places. Bands of coordinates pick the candidates;
at a similarity of 0.85 all bands miss a pair with a chance of 6 in a billion.

Chains of candidates form clusters. The texts of a cluster meet in one task, where candidates are
compared on their full sets unless they are connected already. A cluster too large for one task is
dealt to blocks, first all of them with one block, then whatever is still apart with every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.llm.batches import slices
from natalstat.llm.components import connected_components
from natalstat.llm.repetition import _BYTE_VALUE, _SPACE, _STEP, _mixed, _power_tables
from natalstat.llm.shared import new_folder
from natalstat.operators.sizing import broadcast_small

BANDS, BAND_SIZE = 40, 6
# Shingles compared in one task, unless a single document has more; clusters beyond it are divided.
BLOCK_SHINGLES = 2_000_000
_FIRST = (0x7FEB352D, 0x846CA68B)
_SECOND = (0x85EBCA6B, 0xC2B2AE35)


def shingle_sets(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``size`` words, A-Z in lower case.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    up, down = _power_tables(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=prefix[1:])
    space = _SPACE[data]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    word = _mixed((prefix[end] - prefix[start]) * down[start])
    first = np.searchsorted(start, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    runs = word[: max(len(word) - size + 1, 0)].copy()
    for k in range(1, size):
        runs = runs * _STEP + word[k : k + len(runs)]
    runs = _mixed(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(word[a:b].tobytes())] if b > a else [], np.uint64))
    return sets


def _permuted(places: np.ndarray, by: tuple[int, int]) -> np.ndarray:
    """A fixed permutation of the 2**32 places."""
    out = places ^ (places >> np.uint32(16))
    for factor, shift in zip(by, (15, 16), strict=True):
        out *= np.uint32(factor)
        out ^= out >> np.uint32(shift)
    return out


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """A row of ``length`` coordinates for each set; none may be empty."""
    places = _permuted((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32), _FIRST)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), length), np.uint32)
    for k in range(length):
        out[:, k] = np.minimum.reduceat(_permuted(places - np.uint32(k), _SECOND), starts)
    return out


def _buckets(sets: list[np.ndarray]) -> np.ndarray:
    """A key for each set and band."""
    coordinates = signatures(sets, BANDS * BAND_SIZE).reshape(len(sets), BANDS, BAND_SIZE).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
    for k in range(BAND_SIZE):
        keys = _mixed(keys * _STEP + coordinates[:, :, k])
    return keys.view(np.int64)


def sketch(text: Column, size: int = 5) -> Column:
    """A struct of ``set_id`` (a hash of the whole set), ``n_shingles`` and ``buckets``, one key for each band."""

    @F.arrow_udf("set_id long, n_shingles long, buckets array<long>")
    def sketches(texts: pa.Array) -> pa.Array:
        ids, counts, keys = [], [], []
        for part in slices(texts):
            sets = shingle_sets(part, size)
            ids += [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            counts += [len(s) for s in sets]
            if full := [s for s in sets if len(s)]:
                keys.append(_buckets(full).ravel())
        offsets = np.cumsum([0, *(BANDS * (n > 0) for n in counts)])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys) if keys else [], pa.int64()))
        return pa.StructArray.from_arrays([pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(counts, pa.int64()), lists], ["set_id", "n_shingles", "buckets"])

    return sketches(text)


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _groups(sets: list[np.ndarray], buckets: np.ndarray, percent: int) -> list[int]:
    """For each set, one that stands for all that chains of similar candidates connect it to; candidates share a bucket."""
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    apart: set[tuple[int, int]] = set()

    def linked(some: list[int], others: list[int]) -> bool:
        for a in some:
            for b in others:
                pair = (a, b) if a < b else (b, a)
                if pair not in apart:
                    if _alike(sets[a], sets[b], percent):
                        return True
                    apart.add(pair)
        return False

    left = len(sets) - 1
    keys = buckets.ravel()
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for run in np.split(order // buckets.shape[1], cuts):
        if not left:
            break
        groups: dict[int, list[int]] = {}
        for x in run.tolist() if len(run) > 1 else ():
            groups.setdefault(find(x), []).append(x)
        seen: list[list[int]] = []
        for group in groups.values() if len(groups) > 1 else ():
            own = group
            for other in list(seen):
                if linked(group, other):
                    root[find(other[0])] = find(group[0])
                    left -= 1
                    seen.remove(other)
                    own = own + other
            seen.append(own)
    return [find(x) for x in range(len(sets))]


def _links(cells: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(node, root)`` between the sets of each cell (``cluster``, ``part``, ``cell``, ``set_id``, ``text``, ``buckets``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, {}

        def found() -> pa.RecordBatch:
            ids = np.array(list(held), np.int64)
            if len(ids) > 1:
                roots = ids[_groups([s for s, _ in held.values()], np.array([b for _, b in held.values()]), percent)]
                ids, roots = ids[ids != roots], roots[ids != roots]
            else:
                ids = roots = ids[:0]
            return pa.record_batch({"node": pa.array(ids), "root": pa.array(roots)})

        for batch in batches:
            sets = [s for part in slices(batch["text"]) for s in shingle_sets(part, size)]
            buckets = batch["buckets"].flatten().to_numpy().reshape(-1, BANDS)
            names = zip(*(batch[c].to_pylist() for c in ("cluster", "part", "cell")), strict=True)
            for name, i, own, row in zip(names, batch["set_id"].to_pylist(), sets, buckets, strict=True):
                if name != key:
                    yield found()
                    key, held = name, {}
                # A set that belongs to both sides of a cell comes twice.
                held[i] = (own, row)
        yield found()

    cell = ["cluster", "part", "cell"]
    return cells.select(*cell, "set_id", "text", "buckets").repartition(*cell).sortWithinPartitions(*cell).mapInArrow(search, "node long, root long")


def _confirmed(stored: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, root)``: what chains of links that hold on the full sets connect, within the clusters of ``members``.

    ``members`` has ``set_id``, ``cluster``, ``n_shingles`` and the ``row`` whose text stands for the set.
    """
    texts = stored.select("row", "text", "buckets")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")).checkpoint()
    # The first block of a cluster visits all others.
    visits = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    cells = texts.join(broadcast_small(dealt), "row").withColumn("part", F.lit(0)).withColumn("cell", F.explode(visits))
    links = _links(cells, size, percent).checkpoint()
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links

    edges = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    reached = connected_components(edges).select(F.col("node").alias("set_id"), F.col("root").alias("group"))
    grouped = large.join(reached, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")).checkpoint()
    most = grouped.groupBy("cluster", "group").count().groupBy("cluster").agg(F.max_by("group", F.struct("count", "group")).alias("most"))
    apart = grouped.join(most, "cluster").where("group <> most").drop("most")
    # Sets outside their cluster's largest group meet every block.
    parts = apart.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    some = apart.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")).withColumn("cell", every("blocks"))
    others = grouped.join(parts, "cluster").withColumn("part", every("parts")).withColumn("cell", F.col("block"))
    late = _links(texts.join(some.unionByName(others), "row"), size, percent)
    return connected_components(edges.unionByName(late.toDF("a", "b")))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if ``percent`` of the shingles that either has are in both. ``component_id``
    is the least ``doc_id`` that chains of links lead to, ``kept`` marks the documents that have it.
    Documents without words, or without text, are linked with nothing. Rows without an id take part
    like others; a component of such rows alone has no id, and all of them are kept.
    """
    path = new_folder(docs.sparkSession, "shingles")
    sketched = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", sketch(F.col("text"), size).alias("sketch"))
    sketched.select("row", "doc_id", "text", "sketch.*").write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    worded = stored.where("n_shingles > 0")
    sets = worded.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.min("row").alias("row"), F.max("n_shingles").alias("n_shingles")).checkpoint()

    keys = worded.select("set_id", "buckets").dropDuplicates(["set_id"]).select("set_id", F.explode("buckets").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a <> last").select("bucket", "a")
    candidates = keys.join(shared, "bucket").select("a", F.col("set_id").alias("b"))
    clusters = connected_components(candidates).distinct().select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))

    roots = _confirmed(stored, sets.join(clusters, "set_id"), size, percent).distinct().withColumnRenamed("node", "set_id")
    rooted = sets.select("set_id", "first").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = worded.select("doc_id", "n_shingles", "set_id").join(rooted.join(least, "root").select("set_id", "component_id"), "set_id")
    empty = stored.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return named.select(columns).unionByName(empty.select(columns)).withColumn("kept", F.expr("doc_id <=> component_id"))
