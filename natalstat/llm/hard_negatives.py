"""Hard negatives for contrastive training, from candidate lists that clustered anchors share.

Anchors are clustered by direction. No member of a cluster lies further from its centre than the
cluster's radius, so the angle between a candidate and the centre, less that radius, bounds the
candidate's inner product with every member. Each cluster sorts the candidates by that bound once;
its members walk the list together, and a member stops where the bound shows that no later
candidate can enter its result. Results are those of a full search.

Rows are dealt to blocks and anchors to groups of bounded size. Every pair of a group and a block is
one task, and the best candidates of all blocks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vector components of one side that a task holds.
BLOCK_VALUES = 1 << 25
# Blocks of rows that are made for parallel work even if fewer would hold them.
MOST_SPARE_BLOCKS = 32
SCALE = 256
_STEPS = (256, 4096)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(norms, 1e-300)[:, None], norms


def _clusters(unit: np.ndarray, rounds: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Groups of directions: members, centre and the largest angle between the two."""
    count = math.ceil(math.sqrt(len(unit)))
    centres = unit[np.linspace(0, len(unit) - 1, count).astype(int)]
    for _ in range(rounds):
        own = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(unit, count)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        centres, length = _directions(sums)
        centres[length < 1e-9] = unit[0]
    own = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(unit, count)])
    for k in np.unique(own):
        members = np.flatnonzero(own == k)
        yield members, centres[k], float(np.arccos(np.clip(unit[members] @ centres[k], -1, 1)).max())


class _Best:
    """The first ``k`` candidates of every slot, higher scores first, then smaller ids."""

    def __init__(self, low: np.ndarray, k: int) -> None:
        self.k, self.least = k, low.copy()
        self.slot = np.zeros(0, np.int64)
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def add(self, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        slot, ids, scores = (np.concatenate(x) for x in ((self.slot, slot), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = order[place < self.k]
        full = slot[place == self.k - 1]
        self.least[full] = np.maximum(self.least[full], scores[order][place == self.k - 1])
        self.slot, self.ids, self.scores = slot[place < self.k], ids[kept], scores[kept]


def _walk(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of each slot; anchor ``owner[s]`` wants scores from ``low[s]`` to ``high[s]`` in slot ``s``."""
    unit, reach = _directions(anchors["vector"])
    row_unit, row_reach = _directions(rows["vector"])
    # Sums of integers below 2**24 are exact in single precision.
    exact = np.float32 if reach.max() * row_reach.max() < 2**24 else np.float64
    vectors, row_vectors = anchors["vector"].astype(exact), rows["vector"].astype(exact)
    for members, centre, radius in _clusters(unit):
        angle = np.arccos(np.clip(row_unit @ centre, -1, 1))
        bound = row_reach * np.cos(np.maximum(angle - radius, 0)) + 1e-6 * row_reach + 1e-6
        shared = np.argsort(-bound)
        slots = np.flatnonzero(np.isin(anchors["owner"], members))
        owner, high = anchors["owner"][slots], anchors["high"][slots]
        best = _Best(anchors["low"][slots], k)
        at = 0
        while at < len(shared):
            walking = np.flatnonzero(reach[owner] * bound[shared[at]] >= best.least)
            if not len(walking):
                break
            part = shared[at : at + _STEPS[at > 0]]
            at += len(part)
            active, place = np.unique(owner[walking], return_inverse=True)
            scores = vectors[active] @ row_vectors[part].T
            hit, column = np.nonzero(scores[place] >= best.least[walking][:, None])
            score, slot, row = scores[place[hit], column].astype(float), walking[hit], part[column]
            fits = (score <= high[slot]) & (rows["id"][row] != anchors["id"][owner[slot]])
            fits &= (rows["label"][row] == anchors["label"][owner[slot]]) == same_label
            if fits.any():
                best.add(slot[fits], rows["id"][row[fits]], score[fits])
        if len(best.slot):
            yield pa.record_batch({
                "anchor_id": pa.array(anchors["id"][owner[best.slot]]),
                "slot": pa.array(anchors["slot"][slots[best.slot]].astype(np.int32)),
                "vec_id": pa.array(best.ids),
                "score": pa.array(best.scores.astype(np.int64)),
            })


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of scaled, rounded-down components; short ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(SCALE * column.flatten().to_numpy().astype(float))
    return out


def _best_rows(anchors: DataFrame, rows: DataFrame, width: int, sizes: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """``(anchor_id, slot, vec_id, score, rank)``: the first ``k`` rows for each anchor and range of scores.

    ``anchors`` has the columns of ``rows`` and ``lows`` and ``highs``, arrays with one element a slot.
    """
    held = BLOCK_VALUES // max(width, 1) + 1
    groups = math.ceil(sizes[0] / held)
    blocks = max(math.ceil(sizes[1] / held), min(2 * rows.sparkSession.sparkContext.defaultParallelism, MOST_SPARE_BLOCKS))
    # Rows are dealt in turn, so that repeated ids or vectors spread as well.
    turn = F.monotonically_increasing_id()
    a_cells = anchors.withColumn("group", F.pmod(turn, F.lit(groups))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    limits = [F.lit(None).cast("array<double>").alias(c) for c in ("lows", "highs")]
    r_cells = rows.select("*", *limits, F.pmod(turn, F.lit(blocks)).alias("block")).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    cells = a_cells.unionByName(r_cells).withColumn("cell", (F.col("group") * blocks + F.col("block")).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: list[list[dict[str, np.ndarray]]] = [[], []]
        for batch in batches:
            is_row = batch["lows"].is_null().to_numpy(zero_copy_only=False)
            for side in (0, 1):
                part = batch.filter(pa.array(is_row == bool(side)))
                if not len(part):
                    continue
                found = {"id": part["vec_id"].to_numpy(), "label": part["label"].to_numpy(), "vector": _matrix(part["embedding"], width)}
                if not side:
                    count = part["lows"].value_lengths().to_numpy()
                    found |= {"count": count, "slot": np.concatenate([np.arange(n) for n in count])}
                    found |= {"low": part["lows"].flatten().to_numpy(), "high": part["highs"].flatten().to_numpy()}
                sides[side].append(found)
        if sides[0] and sides[1]:
            anchor_side, row_side = ({c: np.concatenate([p[c] for p in side]) for c in side[0]} for side in sides)
            anchor_side["owner"] = np.repeat(np.arange(len(anchor_side["id"])), anchor_side["count"])
            yield from _walk(anchor_side, row_side, same_label, k)

    found = cells.drop("group", "block").repartitionById(groups * blocks, F.col("cell")).drop("cell").mapInArrow(search, "anchor_id long, slot int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, percents: tuple[int, int] = (50, 95)) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` picks the anchors. A score is the
    inner product with the anchor of components multiplied by 256 and rounded down; higher scores come first,
    then smaller ids. An anchor's positives are its first rows of the same label; the negatives of each are the
    first rows of other labels whose score is within ``percents`` of the positive's. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take no part.
    Missing components of shorter vectors count as zero. An anchor is never matched with rows of its own id; of
    several rows with an anchor's id, the least by label, then vector, is the anchor. Repeated rows count each.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(anchor.isNotNull() & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", anchor.alias("_anchor")).checkpoint()
    anchors = rows.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*")
    rows = rows.drop("_anchor")
    width, row_count = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0)), F.count("*")).first()
    sizes = (max(anchors.count(), 1), row_count)

    anywhere = anchors.select("*", F.array(F.lit(float("-inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs"))
    first = _best_rows(anywhere, rows, width, sizes, True, positives)
    first = first.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    ordered = first.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("found"))
    limit = lambda side, percent: F.transform("found", lambda x: side(x["positive_score"] * percent / 100).cast("double"))
    ranges = ordered.select(F.col("anchor_id").alias("vec_id"), limit(F.ceil, percents[0]).alias("lows"), limit(F.floor, percents[1]).alias("highs"))
    near = _best_rows(anchors.join(ranges, "vec_id"), rows, width, sizes, False, negatives)
    return near.join(first, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
