"""Conversations with faulty turns, repaired by the cheapest edits.

Rows may be kept, given another role, deleted or inserted so that roles follow one another as they
should. A dynamic program over positions and last roles gives every state its least cost to the end.
Among the edits that reach it, the least audit (the edits' initials in order) is found by prefix
doubling: states are ranked by their least audit of one edit, then of two, four and so on, each time
by the pair of ranks at a state and at where its pointers lead. The ranks choose each state's edit,
and doubled pointers list the edits of all conversations at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
# Initials that may follow each role initial; the first key is the start. A conversation may end where marked.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
# Roles that a row can be given or inserted with.
GIVEN = ("user", "assistant")
_ROWS_AT_ONCE = 20_000
_FAR = 1 << 60


def _per_group(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums between neighbouring starts; the last start is the end of all."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[starts])


class Grammar:
    """Which role may follow which, as a table of states; a state is the initial of the last role."""

    def __init__(self, follows: dict[str, str] | None = None, ends: tuple[str, ...] = ENDS) -> None:
        follows = follows or FOLLOWS
        self.states = list(follows)
        self.ends = np.array([s in ends for s in self.states])
        # The last column stands for any other initial.
        self.next = np.array([[self.states.index(c) if c and c in follows[s] else -1 for c in [*self.states, None]] for s in self.states])
        self.given = [self.states.index(role[0]) for role in GIVEN]

    def initials(self, roles: pa.Array) -> np.ndarray:
        found = pc.index_in(pc.utf8_slice_codeunits(roles, 0, 1), pa.array(self.states[1:], roles.type))
        return np.where(found.is_null(), len(self.states), found.fill_null(0).to_numpy(zero_copy_only=False) + 1)


def _least_costs(g: Grammar, starts: np.ndarray, initial: np.ndarray, doomed: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """The least cost to the end from every position (one more than rows in each conversation) and state."""
    sizes = np.diff(starts)
    states = np.arange(len(g.states))
    out = np.full((starts[-1] + len(sizes), len(states)), _FAR, np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    counts = np.searchsorted(-sizes[by_size], -np.arange(sizes.max(initial=0) + 1), "right")
    for left, count in enumerate(counts):
        own = by_size[:count]
        row = starts[own + 1] - left
        at = row + own
        if left:
            after = np.pad(out[at + 1], ((0, 0), (0, 1)), constant_values=_FAR)
            kept = np.take_along_axis(after, g.next[:, initial[row]].T, 1) + extra[row, None]
            kept[doomed[row]] = _FAR
            best = np.minimum(after[:, :-1] + DELETE_COST, kept)
            for role in g.given:
                best = np.minimum(best, np.where(doomed[row, None], _FAR, after[:, g.next[:, role]] + ROLE_COST + extra[row, None]))
        else:
            best = np.where(g.ends, 0, _FAR) + np.zeros((len(own), 1), np.int64)
        for _ in states:
            after = np.pad(best, ((0, 0), (0, 1)), constant_values=_FAR)
            for role in g.given:
                best = np.minimum(best, after[:, g.next[:, role]] + INSERT_COST)
        out[at] = np.minimum(best, _FAR)
    return out


def _ranks(label: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The order of all states by their least audits, from their first edits and the states these may lead to."""
    rank, ends = label.astype(np.int64), first
    while True:
        ahead = rank[ends]
        least = ahead.min(1)
        if not least.any():
            return rank
        # Of the states where the least audit so far may end, those count that go on with the least one.
        chosen = np.take_along_axis(ends, ahead.argmin(1)[:, None], 1)
        ends = np.sort(ends[np.where(ahead == least[:, None], ends, chosen)].reshape(len(ends), -1), 1)
        again = np.pad(ends[:, 1:] == ends[:, :-1], ((0, 0), (1, 0)))
        ends = np.take_along_axis(np.where(again, ends[:, :1], ends), np.argsort(again, 1, kind="stable"), 1)
        ends = ends[:, : int((~again).sum(1).max())]
        # End states keep the least rank, zero.
        rank = np.unique(rank * (rank.max() + 1) + least, return_inverse=True)[1]


def _edits(g: Grammar, starts: np.ndarray, initial: np.ndarray, doomed: np.ndarray, extra: np.ndarray):
    """Costs, and for each conversation its edits: how many, their letters, the row (or -1) and the state after each."""
    count = len(starts) - 1
    cost = _least_costs(g, starts, initial, doomed, extra)
    places, width = cost.shape
    conversation = np.repeat(np.arange(count), np.diff(starts) + 1)
    row = np.arange(places) - conversation
    inside = row < starts[conversation + 1]
    row = np.where(inside, row, 0)
    node = np.arange(places * width).reshape(places, width)
    pad = lambda values, fill: values if len(values) else np.full(1, fill)
    initial, doomed, extra = pad(initial, 0), pad(doomed, True), pad(extra, 0)
    may_keep = inside & ~doomed[row]
    # Letter, state after it (-1: not allowed), whether it passes a row, and cost; in order of letters.
    same = np.broadcast_to(np.arange(width), (places, width))
    arcs = [("D", np.where(inside[:, None], same, -1), True, DELETE_COST)]
    arcs += [("I", np.broadcast_to(g.next[:, r], (places, width)), False, INSERT_COST) for r in g.given]
    arcs += [("K", np.where(may_keep[:, None], g.next[:, initial[row]].T, -1), True, extra[row, None])]
    arcs += [("R", np.where(may_keep[:, None], g.next[:, r], -1), True, ROLE_COST + extra[row, None]) for r in g.given]
    targets = np.stack([np.where(after < 0, node, node - same + after + passes * width) for _, after, passes, _ in arcs], 2).reshape(node.size, -1)
    costs = np.stack([np.where(after < 0, _FAR, paid) for _, after, _, paid in arcs], 2).reshape(node.size, -1)
    flat = cost.ravel()
    best = (costs < _FAR) & (costs + flat[targets] == flat[:, None]) & (flat[:, None] < _FAR)
    letters = np.array([ord(letter) for letter, *_ in arcs])

    label = np.where(best, letters, 255).min(1)
    ended = label == 255
    label = np.where(ended, 0, label)
    first = np.where(best & (letters == label[:, None]), targets, -1)
    first = np.where(first < 0, np.where(ended, node.ravel(), first.max(1))[:, None], first)
    first = np.sort(first, 1)
    first = np.stack([first[:, 0], first[:, -1]], 1) if (first[:, 0] != first[:, -1]).any() else first[:, :1]
    rank = _ranks(label, first)
    choice = np.where(best, letters * (rank.max() + 1) + rank[targets], np.iinfo(np.int64).max).argmin(1)

    jumps = [np.where(ended, node.ravel(), targets[node.ravel(), choice])]
    roots = node[starts[:-1] + np.arange(count), 0]
    steps = (~ended).astype(np.int64)
    while not ended[jumps[-1][roots]].all():
        steps = steps + steps[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    sizes = (steps + steps[jumps[-1]])[roots]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at, place = np.repeat(roots, sizes), np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    for k, jump in enumerate(jumps):
        far = place >> k & 1 == 1
        at[far] = jump[at[far]]
    letter = letters[choice[at]]
    return flat[roots], offsets, letter, np.where(letter == ord("I"), -1, row[at // width]), targets[at, choice[at]] % width


def _repair(rows: pa.Table, g: Grammar) -> pa.RecordBatch:
    """One row for each conversation; rows are in order, and no conversation is cut."""
    rows = rows.combine_chunks()
    conv, turn, role, text = (rows[c].chunk(0) if rows[c].num_chunks else rows[c].combine_chunks() for c in ("conv_id", "turn", "role", "text"))
    role, text = role.fill_null(""), text.fill_null("")
    ids = conv.dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.concatenate(([0], np.flatnonzero(np.diff(ids)) + 1, [len(ids)]))
    number = np.repeat(np.arange(len(starts) - 1), np.diff(starts))

    trimmed = pc.utf8_trim(text, SPACE)
    blank = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    stopped = pc.is_in(pc.utf8_slice_codeunits(trimmed, -1), pa.array([".", "!", "?"], text.type)).to_numpy(zero_copy_only=False)
    codes = [c.dictionary_encode().indices.to_numpy().astype(np.int64) for c in (role, text)]
    said = np.unique(codes[0] * len(ids) + codes[1], return_inverse=True)[1]
    again = np.ones(len(ids), bool)
    again[np.unique(number * len(ids) + said, return_index=True)[1]] = False
    again &= ~blank
    truncated = ~blank & ~again & ~stopped

    initial = g.initials(role)
    misplaced = np.concatenate((np.pad(g.next, ((0, 1), (0, 0)), constant_values=-1)[initial[:-1], initial[1:]] < 0, [False]))
    misplaced[starts[1:] - 1] = False
    known = turn.is_valid().to_numpy(zero_copy_only=False)
    turns = turn.fill_null(0).to_numpy()
    follows = np.concatenate(([False], known[1:] & known[:-1]))
    follows[starts[:-1]] = False
    leap = np.where(follows, np.diff(turns, prepend=turns[:1]) - 1, 0)

    cost, offsets, letter, row, state = _edits(g, starts, initial, blank | again, truncated * TRUNCATED_COST)
    left = letter != ord("D")
    origin = pa.array(row[left], mask=row[left] < 0)
    given = pa.array(list(GIVEN), role.type).take(pa.array([g.given.index(s) if s in g.given else 0 for s in range(len(g.states))])).take(pa.array(state[left]))
    new_role = pc.if_else(pa.array(letter[left] == ord("K")), role.take(origin), given)
    ends = np.concatenate(([0], np.cumsum(left)))[offsets]
    turns_left = pa.StructArray.from_arrays([new_role, text.take(origin).fill_null("")], ["role", "text"])
    audit = pa.StringArray.from_buffers(len(cost), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letter.astype(np.uint8).tobytes()))
    count = lambda values: pa.array(_per_group(values, starts).astype(np.int64))
    return pa.record_batch({
        "conv_id": conv.take(pa.array(starts[:-1])),
        # Between turns that are equal a leap is -1, and no turn is missing.
        "gaps": count(np.maximum(leap, 0)),
        "blank": count(blank), "duplicate": count(again), "truncated": count(truncated), "illegal": count(misplaced),
        "cost": pa.array(cost), "audit": audit,
        "repaired": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), turns_left),
    })


def repaired_conversations(rows: DataFrame, grammar: Grammar | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired turns of each conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows are taken by turn, those without one first; equal turns by role, then text. The first fault of a row
    counts: it is ``blank``, a ``duplicate`` of an earlier row's role and text, or ``truncated`` (its last
    character but white space ends no sentence). Blank and duplicate rows must go; truncated ones cost more to keep.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow one another.
    ``cost`` and ``audit`` tell the edits (D, I, K and R: delete, insert, keep, other role), ``repaired`` the turns
    that result. A missing role or text counts as empty; rows without a ``conv_id`` form one conversation.
    A conversation is one row of the result and has to fit into a task.
    """
    grammar = grammar or Grammar()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            conv = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            cut = len(conv) - int(np.argmax(conv[::-1] != conv[-1])) if len(conv) and (conv != conv[-1]).any() else 0
            held.append(batch.slice(0, cut) if cut else batch)
            size += len(held[-1])
            if cut and size >= _ROWS_AT_ONCE:
                # What follows the cut may belong with the next batch, what precedes it is whole.
                yield _repair(pa.Table.from_batches(held), grammar)
                held, size = [], 0
            if cut:
                held.append(batch.slice(cut))
                size += len(held[-1])
        if size:
            yield _repair(pa.Table.from_batches(held), grammar)

    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"
    columns = [F.col("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"]
    return rows.select(columns).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").mapInArrow(repair, schema)
