"""Shingle similarity, hard negatives and conversation repair against plain searches; all rows are made up."""

from __future__ import annotations

import heapq
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalstat.llm import conversations, hard_negatives, minhash


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _near_copies(seed: int) -> list[tuple[int | None, str | None]]:
    rng = np.random.default_rng(seed)
    docs: list[tuple[int | None, str | None]] = []
    for size in (12, 60, 300):
        base = [f"w{k}" for k in rng.integers(0, 5000, size)]
        for changes in (0, 0, 1, 1, 1, 2, 2, 4, 8):
            words = list(base)
            for k in rng.integers(0, size, changes):
                words[k] = f"x{rng.integers(0, 99)}"
            docs.append((len(docs) + 10, " ".join(words)))
    odd = [None, "", " \n ", "one two", "ONE\ttwo ", "É one", "é one", "a b c d e", "a b c d e a b c d e"]
    return [*docs, *((k, t) for k, t in enumerate(odd)), docs[3], (400, "long " * 50_000 + "end"), (401, "long " * 60_000 + "END")]


@pytest.mark.parametrize("block", [2_000_000, 700])
def test_components_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    docs = _near_copies(3)
    sets = {i: _shingles(t) for i, t in docs}
    root = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, set_id string")
    got = minhash.similar_documents(frame).collect()
    assert len(got) == len(docs) and len(links) > 20
    assert {tuple(r) for r in got} == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_documents_without_ids_take_part(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(None, text), (5, text.upper()), (None, "alone here"), (None, None)]
    got = minhash.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got), key=str) == sorted([(None, 26, 5, False), (5, 26, 5, True), (None, 1, None, True), (None, 0, None, True)], key=str)
    assert minhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_circulant_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(0, 2**63, 3000).astype(np.uint64))
    a, b = values[:2000], values[500:2500]
    same = np.mean(np.equal(*minhash.signatures([a, b], 400)))
    assert abs(same - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.08


def test_hard_negatives_match_a_full_search(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.4, (240, 6)).round(1)
    vectors[100:140] = vectors[99]
    rows = [(k, int(k % 3), [float(x) for x in v], "x") for k, v in enumerate(vectors)]
    rows += [(500, 1, [0.0] * 6, "x"), (501, None, [1.0] * 6, "x"), (502, 1, None, "x"), (503, 1, [1.0, None], "x"), (504, 1, [float("nan")] * 6, "x"), (505, 2, [0.5], "x"), (None, 1, [1.0] * 6, "x"), rows[7]]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, score string")
    valid = [(i, label, np.pad(np.floor(256 * np.array(v)), (0, 6 - len(v)))) for i, label, v, _ in rows if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    want = set()
    for i, label, v in valid:
        if i % 5:
            continue
        scored = sorted(((-int(w @ v), j, m) for j, m, w in valid if j != i))
        for p in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -p[0] <= 100 * -s[0] <= 95 * -p[0]][:3]
            want |= {(i, p[1], rank + 1, n[1], -p[0], -n[0]) for rank, n in enumerate(near)}
    for values in (1 << 25, 200):
        monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", values)
        got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()
        assert {tuple(r) for r in got} == want and len(want) > 100
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_walks_end_where_the_bound_certifies_it(monkeypatch):
    rng = np.random.default_rng(6)
    centres = np.eye(8)[rng.integers(0, 8, 6000)]
    vectors = np.floor(256 * (centres + rng.normal(0, 0.01, centres.shape)))
    anchors = {"id": np.arange(40), "label": np.zeros(40, int), "vector": vectors[:40], "owner": np.arange(40), "slot": np.zeros(40, int), "low": np.full(40, -np.inf), "high": np.full(40, np.inf)}
    rows = {"id": np.arange(6000), "label": np.zeros(6000, int), "vector": vectors}
    seen = []
    plain = hard_negatives._Best.add
    monkeypatch.setattr(hard_negatives, "_STEPS", (64, 64))
    monkeypatch.setattr(hard_negatives._Best, "add", lambda self, *x: (seen.append(1), plain(self, *x))[1])
    got = {}
    for batch in hard_negatives._walk(anchors, rows, True, 2):
        for r in batch.to_pylist():
            got.setdefault(r["anchor_id"], set()).add(r["vec_id"])
    scores = vectors[:40] @ vectors.T
    scores[np.arange(40), np.arange(40)] = -np.inf
    assert got == {k: set(np.lexsort((np.arange(6000), -s))[:2].tolist()) for k, s in enumerate(scores)}
    # A walk over all candidates would take 94 steps for each cluster.
    assert len(seen) < 200


def _plain_repair(rows, follows, ends):
    """Cheapest edits, then the least letters, by a search in order of both."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        core = (text or "").strip(conversations.SPACE)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, k, last = heapq.heappop(heap)
        if k == len(rows) and last in ends:
            return faults, cost, audit
        if (k, last) in done:
            continue
        done.add((k, last))
        steps = [(2, "I", 0, r) for r in "ua"]
        if k < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, last))
            if faults[k] not in ("blank", "duplicate"):
                more = faults[k] == "truncated"
                steps += [(more, "K", 1, (rows[k][1] or "")[:1]), *((2 + more, "R", 1, r) for r in "ua")]
        for paid, letter, passed, role in steps:
            if role and role in follows[last]:
                heapq.heappush(heap, (cost + paid, audit + letter, k + passed, role))


@pytest.mark.parametrize("follows, ends", [(None, ("", "a")), ({"": "sua", "s": "ua", "u": "ua", "a": "us"}, ("a", "s"))])
def test_repairs_are_cheapest_and_least(spark, follows, ends):
    rng = np.random.default_rng(8)
    # Made-up turns, many of them faulty on purpose.
    texts = ["Yes.", "no", "", " \n", None, "What?", "a b!", "and then"]
    roles = ["user", "assistant", "system", "tool", None, "user", "assistant"]
    talks = {k: [(None if rng.random() < 0.1 else int(rng.integers(0, 9)), roles[rng.integers(0, 7)], texts[rng.integers(0, 8)]) for _ in range(rng.integers(1, 9))] for k in range(150)}
    talks[900] = [(k, "user" if k % 3 else "assistant", f"turn {k}.") for k in range(700)]
    rows = [(k, *r, "x") for k, talk in talks.items() for r in talk]
    grammar = conversations.Grammar(follows, ends) if follows else None
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in conversations.repaired_conversations(frame, grammar).collect()}
    allowed = follows or conversations.FOLLOWS
    assert got.keys() == talks.keys()
    for k, talk in talks.items():
        faults, cost, audit = _plain_repair(talk, allowed, ends)
        r = got[k]
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit) == (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit)
        turns = {t for t, *_ in talk if t is not None}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        last = ""
        for turn in r.repaired:
            assert turn.role[0] in allowed[last]
            last = turn.role[0]
        assert last in ends and len(r.repaired) == len(audit) - audit.count("D")


def test_turns_without_a_conversation_form_one(spark):
    rows = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."), (3, 0, "user", "Hi.")]
    got = conversations.repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {(r.conv_id, r.audit) for r in got.collect()} == {(None, "KK"), (3, "KI")}
    assert conversations.repaired_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
