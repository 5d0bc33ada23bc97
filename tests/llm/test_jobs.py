"""Operators on small tables with nulls, repeated rows and clashing column names; all rows are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from natalstat.llm import decontaminate, lattice, mixing, simhash, token_store, warc
from natalstat.llm.shared import new_folder

SCHEMA = "doc_id long, text string, source string, fp string, size string"
WORDS = [f"word{k}" for k in range(60)]


def _docs(spark):
    rows = [(1, " ".join(WORDS)), (2, " ".join(WORDS).upper()), (3, None), (4, ""), (5, "short one"), (5, "short one"), (6, " ".join(WORDS[5:40]) + " more")]
    return spark.createDataFrame([(i, t, None if i == 6 else "ab"[i % 2], "x", "y") for i, t in rows], SCHEMA)


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.integers(-(2**63), 2**63, 12)
    prints = {int(b ^ f) for b in base for f in (1 << rng.integers(0, 64, (15, 2))).astype(np.int64).T[0]}
    for crowded in (20_000, 3):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        edges = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
        got = {r.node: r.root for r in simhash.connected_components(edges).collect()}
        root = {p: p for p in prints}
        while True:
            new = {p: min(root[q] for q in prints if ((p ^ q) & (2**64 - 1)).bit_count() <= 2) for p in prints}
            if new == root:
                break
            root = new
        assert {p: got.get(p, p) for p in prints} == root


def test_near_duplicates_of_odd_rows(spark):
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(_docs(spark)).collect()}
    assert got >= {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5)}


def test_unrelated_documents_without_or_with_shared_ids_stay(spark, scratch):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b").upper()), (7, text("c")), (7, text("d")), (7, text("d")), (9, text("a")), (None, text("e")), (7, text("f"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    got = [(r.doc_id, r.text.lower()) for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(9, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (None, text("e")), (7, text("f"))], key=str)
    items = [(1, " ".join(text("e").split()[10:40])), (2, " ".join(text("f").split()[10:40]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, scratch).collect()
    assert sorted(r.text[0].lower() for r in clean) == ["a", "b", "c", "d"]


def test_tokens_are_read_back(spark):
    path = new_folder(spark, "tokens")
    token_store.write_tokens(_docs(spark), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id=2)
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 2, 3, 4, 5, 5, 6]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert rows[2].token_ids == [2]
    assert [r.token_ids for r in token_store.read_tokens(spark, path, [6]).collect()] == [rows[-1].token_ids]


def test_dictionary_knows_what_stands_late_in_texts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_store.Encoder(f.read())
    docs = spark.createDataFrame([(k, "first " * 400 + "last " * 800) for k in range(3)], "doc_id long, text string")
    docs = docs.withColumn("text", F.concat("text", F.col("doc_id").cast("string")))
    assert encoder.encode([" last last last"])[0] in token_store._dictionary(docs, encoder)


def test_mix_comes_within_a_document_of_each_target(spark):
    docs = [(k, "w " * (k % 7 + 1), None if k % 3 == 0 else f"s{k % 3}") for k in range(300)]
    rows = mixing.mixed(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 3.5
    assert all(r.taken <= 3 * r["size"] for r in rows) and math.isclose(sum({r.target for r in rows}), sum(r["size"] for r in rows))


def test_rates_tilt_by_length_as_a_plain_search_finds(spark):
    rng = np.random.default_rng(4)
    docs = [(k, "w " * int(rng.integers(1, 200)), "small" if k % 4 else None) for k in range(400)]
    wanted = {"small": 9_000.0, None: 22_000.0}
    table = spark.createDataFrame([(k, t, s, "x") for k, t, s in docs], "doc_id long, text string, source string, size string")
    targets = spark.createDataFrame(list(wanted.items()), "source string, target double")
    rules, _ = mixing.copy_rules(table, targets)
    found = {r.source: r.multiplier for r in rules.collect()}
    taken = {r.doc_id: r.taken / r["size"] for r in mixing.mixed(table, targets).collect()}
    for source, target in wanted.items():
        sizes = {k: len(t.split()) for k, t, s in docs if s == source}
        low, high = -2.0, 2.0
        for _ in range(100):
            x = (low + high) / 2
            low, high = (x, high) if sum(n * min(3, math.exp(x * n)) for n in sizes.values()) < target else (low, x)
        assert math.isclose(found[source], x, rel_tol=1e-4)
        assert all(math.floor(r) <= taken[k] <= math.floor(r) + 1 for k, n in sizes.items() for r in [min(3, math.exp(x * n))])
        assert abs(sum(taken[k] * n for k, n in sizes.items()) - target) <= 100


def test_mix_of_odd_sources(spark):
    assert mixing.mixed(_docs(spark).limit(0)).count() == 0
    rows = mixing.mixed(_docs(spark), spark.createDataFrame([("a", 0.0), ("b", 1e9)], "source string, target double")).collect()
    # No source gives more than three times its size; one without a target gives nothing.
    assert {(r.doc_id, r.taken) for r in rows} == {(1, 180), (2, 0), (3, 0), (4, 0), (5, 6), (6, 0)}


def test_benchmark_items_are_found(spark):
    items = spark.createDataFrame([(7, " ".join(WORDS[10:40])), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.contaminated(_docs(spark), items).collect()}
    assert got == {(1, 7, 10), (2, 7, 10), (6, 7, 5)}


def test_leaks_without_an_id_and_of_few_words_count_too(spark):
    text = " ".join(WORDS)
    rows = [(1, text), (None, text), (None, text + " more"), (None, "nothing of it"), (None, None), (2, "Yes, it is."), (3, "yes it is so, and so on"), (4, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, " ".join(WORDS[10:40])), (8, "yes it is"), (9, "")], "item_id long, text string")
    got = [(r.doc_id, r.item_id, r.first_word) for r in decontaminate.contaminated(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(1, 7, 10), (None, 7, 10), (None, 7, 10), (2, 8, 0)], key=str)
    assert decontaminate.contaminated(docs.limit(0), items).count() == decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_leaks_match_a_plain_search_of_all_windows(spark):
    rng = np.random.default_rng(3)
    items = {k: [f"i{w}" for w in rng.integers(0, 9 if k == 2 else 500, 30)] for k in range(6)}
    docs = {}
    for k in range(60):
        passage = items[k % 6].copy()
        for at in rng.choice(30, k % 4, replace=False):
            passage[at] = "changed"
        docs[k] = [*(f"a{w}" for w in rng.integers(0, 99, k % 13)), *passage[k % 3 :], *(f"b{w}" for w in rng.integers(0, 99, k % 7))]
    grams = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    def best(doc: list[str], item: list[str]) -> float:
        of_item, of_doc = grams(item), grams(doc)
        windows = [Counter(of_doc[i : i + len(of_item)]) for i in range(max(1, len(of_doc) - len(of_item) + 1))]
        return max((w & Counter(of_item)).total() / (w | Counter(of_item)).total() for w in windows)

    expected = {(d, i): best(doc, item) for d, doc in docs.items() for i, item in items.items()}
    frame = lambda texts, name: spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], f"{name} long, text string")
    found = decontaminate.contaminated(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found}
    assert got == {pair: round(s, 9) for pair, s in expected.items() if s >= 0.8} and len(got) >= 15
    # The fingerprint index decides which windows are compared at all: with no bit to differ in, only equal ones are.
    exact = decontaminate.contaminated(frame(docs, "doc_id"), frame(items, "item_id"), radius=0).collect()
    assert {(r.doc_id, r.item_id) for r in exact} == {pair for pair, s in expected.items() if s == 1}


def test_archives_hold_equal_payloads_once(spark):
    pages = [(1, "u", "<a>é"), (2, "u", "<a>é"), (3, None, None), (4, "x\r\ny", ""), (5, "z", "q\r\n\r\nWARC/1.1\r\n")]
    path = new_folder(spark, "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = warc.read_archives(spark, path)
    kept = {r.page: bytes(r.payload).decode() for r in records.where("record_type = 'response'").withColumn("page", warc.page_number("record_id")).collect()}
    assert kept == {2: "<a>é", 4: "", 5: "q\r\n\r\nWARC/1.1\r\n"}
    assert {r.refers_to for r in records.where("record_type = 'revisit'").collect()} == {"<urn:page:2>", "<urn:page:4>"}


def test_damaged_payloads_show_in_length_and_digest(spark, scratch):
    pages = [(1, "u", "first page"), (2, "u", "first page"), (3, "u", "second page"), (4, "u", "é")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"file://{scratch}/a")
    digest = lambda text: base64.b32encode(hashlib.sha1(text).digest()).decode()
    read = lambda: {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in warc.page_records(spark, f"file://{scratch}/a").collect()}
    whole = {1: (10, digest(b"first page"), 2), 2: (10, digest(b"first page"), None), 3: (11, digest(b"second page"), None), 4: (2, digest("é".encode()), None)}
    assert read() == whole
    # The archives are damaged on purpose, for the test: one payload is altered, what holds another ends within it.
    for file in Path(scratch, "a").glob("*.warc"):
        file.write_bytes(file.read_bytes().replace(b"second page", b"sec0nd page"))
    assert read() == whole | {3: (11, digest(b"sec0nd page"), None)}
    Path(scratch, "b").mkdir()
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:5>\r\nX-Payload-Length: 9\r\nContent-Length: 9\r\n\r\ncut o"
    Path(scratch, "b", "part.warc").write_bytes(record)
    assert [(r.payload_bytes, r.payload_digest) for r in warc.page_records(spark, f"file://{scratch}/b").collect()] == [(5, digest(b"cut o"))]


def test_frequent_words_fit_the_limit(spark):
    words = spark.createDataFrame([(k, 1 + 1000 // (k + 1)) for k in range(500)], "word long, uses long").checkpoint()
    for most in (0, 1, 7, 100, 499, 500):
        held = words.where(words["uses"] >= lattice._least_uses(words, most)).count()
        assert held <= most and (held >= most // 2 or most == 499)
    assert lattice._least_uses(words.limit(0), 5) > 0


def test_lattice_sums_over_all_segmentations(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(file, "rb") as f:
        pieces = lattice._pieces(f.read())[1]
    counts = np.random.default_rng(1).integers(0, 1000, len(pieces)).astype(float)
    p = dict(zip(pieces, (counts + 0.1) / (counts + 0.1).sum(), strict=True))

    def plain(word: str) -> float:
        sums = [1.0]
        for end in range(1, len(word) + 1):
            ways = sum(sums[k] * p.get(word[k:end], 0) for k in range(end))
            spelt = math.prod(p[f"<0x{b:02X}>"] for b in word[end - 1].encode())
            sums.append(ways + (0 if word[end - 1] in p else sums[-1] * spelt))
        return math.log10(sums[-1])

    words = ["the", "thtionble", "a", "éeuxment", "😀ab", '"quoted"']
    assert np.allclose(lattice.Lattice(pieces, counts).log10(words), [plain("▁" + w) for w in words])
    rows = lattice.document_scores(_docs(spark), file, frequent=5).collect()
    looked_up = lattice.document_scores(_docs(spark), file, frequent=50).collect()
    key = lambda r: (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
    assert sorted(map(key, rows)) == sorted(map(key, looked_up))
    scores = {r.doc_id: r for r in rows}
    uses = Counter(w for t in [" ".join(WORDS)] * 2 for w in t.split())
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 5, 5, 6] and len(set(rows)) == 6
    assert scores[3].n_tokens == 1 and scores[1].n_tokens == len(uses) + 1
