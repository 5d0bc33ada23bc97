"""Quality rules from repetition: how much of a text lies inside repeated word runs and lines.

A text's bytes get one prefix sum of a polynomial hash, from which the hash of every word and
line follows by subtraction. Word hashes combine to rolling hashes of word n-grams of several
lengths. An n-gram found twice or more in a text marks its words; the characters of marked words,
and of lines equal to an earlier line, are measured against all characters in words.

Words are runs of anything but ASCII white space. A null or empty text has no words and fails.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.llm.batches import slices

MIN_WORDS = 10
MAX_REPEAT_WORD_PERCENT = 20
# Largest share of a text's word characters inside repeated n-grams, by n-gram length in words. Prose as long as a
# book repeats many of its three- and four-word runs, hence their higher limits; stuttering texts ("so so so so so it it
# it it it") repeat nearly all of them and yet no longer run.
NGRAM_LIMITS = {3: 0.50, 4: 0.30, 5: 0.25, 8: 0.22, 12: 0.20}
# Largest share of a text's characters in lines equal to an earlier line.
LINE_LIMIT = 0.30

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[list(b"#*$%&|<>")] = 1
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for that many positions."""
    if len(_powers["up"]) < length:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(length, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = np.unique(twice)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def measure(texts: list[bytes], ngrams: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts per text: words, characters, symbols, repeated lines, words and characters in repeated n-grams."""
    n = len(texts)
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    doc_start = np.cumsum([1, *(len(t) + 1 for t in texts)])  # the last is the end of all
    up, down = _power_tables(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=prefix[1:])
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    hashed = lambda start, end: _mixed((prefix[end] - prefix[start]) * down[start])
    per_doc = lambda values, first: np.diff(np.concatenate(([0], np.cumsum(values)))[first])

    space = _SPACE[data]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    first_word = np.searchsorted(start, doc_start)
    doc = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first_word))
    word, chars = hashed(start, end), points[end] - points[start]
    out = {
        "n_words": np.diff(first_word),
        "word_chars": per_doc(chars, first_word),
        "n_symbols": np.add.reduceat(_SYMBOL[data], doc_start[:-1], dtype=np.int64) if n else np.zeros(0, np.int64),
    }

    breaks = np.flatnonzero(data == 10)
    line_start, line_end = breaks[:-1] + 1, breaks[1:]
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_doc = np.searchsorted(doc_start, line_start, "right") - 1
    key = _mixed(hashed(line_start, line_end) + _STEP * line_doc.astype(np.uint64))
    later = np.ones(len(key), bool)
    later[np.unique(key, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(line_doc[later], minlength=n)
    out["dup_line_chars"] = np.bincount(line_doc[later], (points[line_end] - points[line_start])[later], n).astype(np.int64)

    salt = _mixed(doc + np.uint64(1))
    for size in ngrams:
        marked = np.zeros(len(word) + 1, np.int64)
        if len(word) >= size:
            count = len(word) - size + 1
            gram = word[:count].copy()
            for k in range(1, size):
                gram = gram * _STEP + word[k : k + count]
            inside = np.flatnonzero(doc[:count] == doc[size - 1 :])
            at = inside[_repeated(_mixed(gram[inside]) ^ salt[inside])]
            marked[at] += 1
            marked[at + size] -= 1
        covered = np.cumsum(marked)[:-1] > 0
        out[f"repeat_words_{size}"] = per_doc(covered, first_word)
        out[f"repeat_chars_{size}"] = per_doc(covered * chars, first_word)
    return out


def repetition_rules(
    text: Column,
    ngram_limits: dict[int, float] | None = None,
    line_limit: float = LINE_LIMIT,
) -> Column:
    """A struct of repetition counts and verdicts for a text column.

    ``base_failed``: under ten words, or over a fifth of the words in repeated five-word runs.
    ``kept``: not failed, and no repeated share over its limit.
    """
    limits = {5: 1.0} | (NGRAM_LIMITS if ngram_limits is None else ngram_limits)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")
    shares = [f"repeat_share_{n}" for n in limits]
    schema = ", ".join([*(f"{c} long" for c in counts), "base_failed boolean", "kept boolean", *(f"{s} double" for s in shares)])

    @F.arrow_udf(schema)
    def rules(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            m = measure(part, tuple(limits))
            m["n_repeat_words"] = m["repeat_words_5"]
            chars = np.maximum(m["word_chars"], 1)
            m["base_failed"] = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_WORD_PERCENT * m["n_words"])
            m["kept"] = ~m["base_failed"] & (m["dup_line_chars"] <= line_limit * chars)
            for n, limit in limits.items():
                m[f"repeat_share_{n}"] = m[f"repeat_chars_{n}"] / chars
                m["kept"] &= m[f"repeat_share_{n}"] <= limit
            parts.append(pa.StructArray.from_arrays([pa.array(m[c]) for c in (*counts, "base_failed", "kept", *shares)], [*counts, "base_failed", "kept", *shares]))
        return pa.concat_arrays(parts)

    return rules(text)


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its repetition counts and verdicts."""
    rules = docs.select("doc_id", repetition_rules(F.col("text")).alias("rules"))
    order = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rest = [f.name for f in rules.schema["rules"].dataType if f.name not in order]
    return rules.select("doc_id", *(F.col("rules")[c].alias(c) for c in [*order, *rest]))
