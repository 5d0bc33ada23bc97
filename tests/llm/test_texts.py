"""Operators on single texts, held against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from natalstat.llm import main_text, personal_data, repetition, token_store, toxicity

TEXTS = ["", " ", "a", "one two one two one two one two one two", "same line\nsame line\n \nother é", "x" * 5000, "\n\n", "a b c d e f a b c d e g"]


def _plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    covered = {k + j for k in range(len(words) - 4) if grams[tuple(words[k : k + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)


def test_repetition_counts():
    found = repetition.measure([t.encode() for t in TEXTS], (5,))
    names = ("n_words", "word_chars", "n_dup_lines", "repeat_words_5")
    assert [tuple(int(found[n][k]) for n in names) for k in range(len(TEXTS))] == list(map(_plain_counts, TEXTS))


def test_shares_of_repeated_runs_and_symbols():
    found = repetition.measure([t.encode() for t in [*TEXTS, "#a $b a|b ## é<"]], (2, 4))
    for k, text in enumerate([*TEXTS, "#a $b a|b ## é<"]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert found["n_symbols"][k] == len(re.findall(r"[#*$%&|<>]", text))
        for n in (2, 4):
            grams = Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
            covered = {i + j for i in range(len(words) - n + 1) if grams[tuple(words[i : i + n])] > 1 for j in range(n)}
            assert found[f"repeat_chars_{n}"][k] == sum(len(words[i]) for i in covered)


def test_stuttering_texts_are_rejected_by_their_short_runs(spark):
    prose = " ".join(f"word{k % 97} and{k % 89}" for k in range(300))
    stutter = " ".join(w for k in range(8) for w in [f"word{k}"] * 5)
    docs = spark.createDataFrame([(1, prose, 0), (2, stutter, 0), (3, None, 0)], "doc_id long, text string, kept int")
    got = {r.doc_id: (r.base_failed, r.kept) for r in repetition.repetition_report(docs).collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (True, False)}
    without = docs.select("doc_id", repetition.repetition_rules(docs["text"], {}).alias("r")).where("r.kept").collect()
    assert {r.doc_id for r in without} == {1, 2}


def test_words_are_encoded_as_in_whole_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as f:
        encoder = token_store.Encoder(f.read(), end_id=2)
    texts = [*TEXTS, "it's  two\t spaces ", "<|endoftext|> as text", "a\0b c", " lead", "日本 語　x", "😀 ok"]
    whole = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(t, encoder.width).tolist() for t in encoder.encode(texts)] == [[*e.ids, 2] for e in whole]


@pytest.mark.parametrize(("text", "spans"), [
    ("a@b@c.de", [("email", 2, 8)]),
    ("1.2.3.4.5 and 1.2.3.400", [("ip", 0, 7)]),
    ("pay 4111 1111 1111 1111 or 4111 1111 1111 1112", [("card", 4, 23)]),
    ("+44 (20) 5555-0100", [("phone", 0, 18)]),
    ("", []),
])
def test_personal_data_patterns(text, spans):
    assert personal_data.pattern_spans(text) == spans


def test_tagger_finds_other_spellings_and_most_held_out_characters():
    tagger = personal_data.trained_tagger()
    x, y = personal_data.training_rows(300, seed=99)
    assert (tagger.tag(x) == y).mean() > 0.9
    assert personal_data.tagger_spans(["call (017) 555-7713 now", "no digits", ""], tagger) == [[("phone", 5, 19)], [], []]


@pytest.mark.parametrize("address", [
    "alice.johnson @ mailserver.example.com",
    "maximilian.featherstonehaugh @ post.example.org",
    "bob.smith @ correspondence.department.example.net",
])
def test_spaced_addresses_are_found_whole(address):
    # The addresses are made up for the test.
    text = f"please write to {address}. Or to {address} later on"
    found = personal_data.tagger_spans([text], personal_data.trained_tagger())[0]
    assert [(kind, text[a:b]) for kind, a, b in found] == [("email", address)] * 2


def test_main_text_leaves_out_what_surrounds_the_article():
    page = (
        "<body><div class='cookie-notice'>We use cookies.</div><nav><a href=x>Home</a></nav><div class=content><h1>Title &amp; more</h1>"
        "<p>First  words\n with <b>bold</b> text, and so on.<p>Second part is here. It has two sentences.</div>"
        "<div id=comments><h3>Comments</h3><p>I like this, really. Thanks.</p></div><script>x</script><footer>me</footer>"
    )
    got = main_text.extract([page, ""], main_text.trained_trees())
    assert got == ["Title & more\n\nFirst words with bold text, and so on.\n\nSecond part is here. It has two sentences.", ""]


ARTICLE = "<div class=content><h1>A title</h1><p>First words of it, and so on. More of them.<p>Second part is here. It has two sentences.</div>"


@pytest.mark.parametrize("page", [
    "<head><title>Name</title><meta charset=utf-8><style>p {}</style><body>" + ARTICLE,
    "<head><title>Name</title>" + ARTICLE,
    "<html><head><title>Name</title></head><body>" + ARTICLE,
    "<body><div><label>Find</div>" + ARTICLE,
    "<body><div><button><b>Go</b></div>" + ARTICLE,
    "<body><object data=x>" + ARTICLE,
    "<body><label>Find<button><div>Go</div></button>" + ARTICLE + "<form><p>Your name<label>Find</form>",
    "<body><datalist><option>One<option>Two</datalist>" + ARTICLE,
])
def test_main_text_needs_no_end_tags_of_what_is_silent(page):
    expected = "A title\n\nFirst words of it, and so on. More of them.\n\nSecond part is here. It has two sentences."
    assert main_text.extract([page], main_text.trained_trees()) == [expected]


def test_formulas_stay_in_the_article():
    page = ARTICLE.replace("First words", "Where <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> first words")
    assert "Where x=2 first words of it" in main_text.extract([page], main_text.trained_trees())[0]


def test_end_tags_without_a_start_do_not_search_deep_pages():
    page = "<div>" * 20_000 + "</section></p>" * 20_000 + "deep" + "</div>" * 20_000 + "<p>out</p>"
    builder = main_text.TreeBuilder()
    started = time.process_time()
    builder.feed(page)
    builder.close()
    assert time.process_time() - started < 5
    assert [child.tag for child in builder.root.children] == ["div", "p"]


def test_kept_blocks_lie_in_kept_blocks():
    nodes = main_text.tree("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    kept = main_text.decode(nodes, np.array([1.0, -5, 2, 2, -1, 3]))
    assert kept == [True, False, False, False, True, True]


def test_classifier_chain_on_held_out_texts():
    rng = np.random.default_rng(1)
    draw = lambda bad: " ".join([*rng.choice(["tree", "house", "river", "stone", "cloud"], 9), "nasty" if bad else "kind"])
    truth = np.arange(200) % 3 == 0
    labels = np.stack([~truth, truth], 1).astype(int)
    _, outside = toxicity.fit_chain([draw(t) for t in truth], labels)
    assert ((outside[:, 1] > 0.5) == truth).all()
