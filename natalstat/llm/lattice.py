"""Log-probability of documents from a lattice of subwords.

The pieces of an existing subword vocabulary get unigram probabilities from the training documents:
how often the vocabulary's own segmentation uses each, then refined over all segmentations. A word's probability is then the sum over all
ways to cut it into pieces, computed by a forward recursion in log space. Pieces never cross white
space, so a document's probability is the product over its words and its end.

Each distinct word is scored once, whatever its number of uses. The most frequent words, a bounded
number, are broadcast and looked up where the text is read; all others are joined by word. So no
frequent word is gathered in one task, and the word table may grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT_WORDS = 100_000
_WORDS_AT_ONCE = 100_000
_CELLS_AT_ONCE = 250_000
_MARK = "▁"  # stands before every word in the vocabulary
_SMOOTHING = 0.1
_BASE = 0x9E3779B97F4A7C15
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training, by the checksum of its id; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


class Lattice:
    """Marginal log10 probabilities of words under unigram piece probabilities."""

    def __init__(self, pieces: list[str], counts: np.ndarray) -> None:
        logp = np.log(counts + _SMOOTHING) - math.log((counts + _SMOOTHING).sum())
        self.bytes = np.array([logp[pieces.index(f"<0x{b:02X}>")] for b in range(256)])
        # Only a word's mark stands first, so pieces with another white space mark are of no use.
        own = [(p, s, k) for k, (p, s) in enumerate(zip(pieces, logp, strict=True)) if p and _MARK not in p[1:] and not (p[0] == "<" and p[-1] == ">" and len(p) > 2)]
        self.longest = max(len(p) for p, *_ in own)
        self.size = len(pieces)
        keys = np.array([self._prefix(np.array([p]))[0, -1] for p, *_ in own], np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.array([s for _, s, _ in own])[order]
        self.numbers = np.array([k for *_, k in own])[order]
        # The first key at or after each value of the top bits narrows the search to a key or two.
        self.first = np.searchsorted(self.keys, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
        self.most = int(np.bincount((self.keys >> np.uint64(44)).astype(np.int64)).max())
        self.keys = np.append(self.keys, np.zeros(self.most, np.uint64))
        self.scores = np.append(self.scores, np.full(self.most, -np.inf))

    def _power(self, length: int, base: int) -> np.ndarray:
        table = np.full(length, base, np.uint64)
        table[0] = 1
        return np.multiply.accumulate(table)

    def _prefix(self, words: np.ndarray) -> np.ndarray:
        """Running hashes over the characters of words of one length."""
        length = words.dtype.itemsize // 4
        points = words.view("<u4").reshape(len(words), length).astype(np.uint64)
        points = (points + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        points = (points ^ (points >> np.uint64(31))) * self._power(length, _BASE)
        return np.concatenate((np.zeros((len(words), 1), np.uint64), np.cumsum(points, axis=1, dtype=np.uint64)), axis=1)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        """Where a piece stands in the table; the last place, of probability zero, is for what is none."""
        at = self.first[(keys >> np.uint64(44)).astype(np.int64)]
        out = np.full(keys.shape, len(self.keys) - 1)
        for k in range(self.most):
            out = np.where(self.keys[at + k] == keys, at + k, out)
        return out

    def _same_length(self, words: list[str], weights: np.ndarray | None, expected: np.ndarray | None) -> np.ndarray:
        length = len(words[0])
        array = np.array(words, f"<U{length}")
        prefix, down = self._prefix(array), self._power(length, pow(_BASE, -1, 2**64))
        sizes = range(1, min(length, self.longest) + 1)
        places = [self._place((prefix[:, n:] - prefix[:, :-n]) * down[: length - n + 1]) for n in sizes]
        scores = [self.scores[at] for at in places]
        # A character outside the vocabulary is spelt in bytes.
        rows, columns = np.nonzero(np.isneginf(scores[0]))
        scores[0][rows, columns] = [self.bytes[list(words[r][c].encode("utf-8", "replace"))].sum() for r, c in zip(rows, columns, strict=True)]
        forward = np.zeros((length + 1, len(words)))
        for end in range(1, length + 1):
            forward[end] = _log_sum([forward[end - n] + scores[n - 1][:, end - n] for n in sizes if n <= end])
        if expected is not None:
            backward = np.zeros((length + 1, len(words)))
            for start in range(length - 1, -1, -1):
                backward[start] = _log_sum([backward[start + n] + scores[n - 1][:, start] for n in sizes if n <= length - start])
            for n in sizes:
                share = forward[: length + 1 - n].T + scores[n - 1] + backward[n:].T - forward[-1][:, None]
                expected += np.bincount(places[n - 1].ravel(), (np.exp(share) * weights[:, None]).ravel(), len(expected))
        return forward[-1]

    def _by_length(self, words: list[str], weights: np.ndarray | None = None, expected: np.ndarray | None = None) -> np.ndarray:
        out = np.zeros(len(words))
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
            step = max(1, _CELLS_AT_ONCE // (int(lengths[group[0]]) + 1))
            for part in np.split(group, range(step, len(group), step)):
                out[part] = self._same_length([_MARK + words[k] for k in part], None if weights is None else weights[part], expected)
        return out

    def log10(self, words: list[str]) -> np.ndarray:
        """Each word's probability over all its segmentations."""
        return self._by_length(words) / math.log(10)

    def expected_uses(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece of the vocabulary is used, over all segmentations by their probability."""
        expected = np.zeros(len(self.scores))
        self._by_length(words, weights, expected)
        return np.bincount(self.numbers, expected[: len(self.numbers)], self.size)


def _log_sum(ways: list[np.ndarray]) -> np.ndarray:
    values = np.stack(ways)
    best = values.max(0)
    return best + np.log(np.exp(values - best).sum(0))


def _pieces(vocabulary: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[str]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return model, [model.id_to_piece(k) for k in range(model.get_piece_size())]


def _piece_counts(words: DataFrame, vocabulary, counts=None) -> np.ndarray:
    """How often the training texts use each piece: by the vocabulary's own segmentation, or given
    earlier counts, over all segmentations. One row a piece comes back, which the vocabulary bounds."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pieces = _pieces(vocabulary.value)
        lattice = None if counts is None else Lattice(pieces, counts.value)
        total = np.zeros(len(pieces))
        for held in _gathered(batches):
            texts, uses = held["word"].to_pylist(), held["trained"].to_numpy().astype(float)
            if lattice:
                total += lattice.expected_uses(texts, uses)
            else:
                ids = model.encode(texts, num_threads=1)
                uses = np.repeat(uses, [len(i) for i in ids])
                total += np.bincount(np.fromiter((k for i in ids for k in i), np.int64, len(uses)), uses, len(pieces))
        used = np.flatnonzero(total)
        yield pa.record_batch({"piece": used, "uses": total[used]})

    uses = words.where("trained > 0").select("word", "trained").mapInArrow(counted, "piece long, uses double")
    out = np.zeros(len(_pieces(vocabulary.value)[1]))
    for row in uses.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
        out[row["piece"]] = row["uses"]
    return out


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``_WORDS_AT_ONCE`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _WORDS_AT_ONCE:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def _least_uses(words: DataFrame, most: int) -> int:
    """The least number of uses that at most ``most`` words reach, from the numbers of words in each sixteenth of an octave."""
    step = F.floor(F.log2("uses") * 16).alias("step")
    held, least = 0, 2**63 - 1
    # A count below 2**63 has under 16 * 63 steps.
    for row in words.groupBy(step).agg(F.count("*").alias("words"), F.min("uses").alias("uses")).orderBy(F.desc("step")).collect():
        held += row["words"]
        if held > most:
            break
        least = row["uses"]
    return least


def document_scores(docs: DataFrame, vocabulary_file: str, frequent: int = FREQUENT_WORDS, rounds: int = 1) -> DataFrame:
    """Scores of ``docs`` (``doc_id``, ``text``) under word unigrams and under the subword lattice.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are words
    (A-Z lower-cased) and one end a document. ``base_score`` is the log10 probability under add-one
    word unigrams, ``score`` that of the lattice. ``rounds`` is the number of passes that refine the pieces'
    probabilities. Documents that :func:`held_out` marks are scored but
    not learned from. A null text counts as empty. Every row of ``docs`` gives one.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, "rb") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    space = r"[\x20\x09-\x0D]+"
    # Words are lower-cased after they are counted, when there are far fewer.
    words = (
        docs.select((~held_out(F.col("doc_id"))).cast("int").alias("trained"), F.explode(F.split("text", space)).alias("word"))
        .groupBy("word").agg(F.sum("trained").alias("trained"), F.count("*").alias("uses"))
        .where("word <> ''")
        .groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("trained").alias("trained"), F.sum("uses").alias("uses"))
        .checkpoint()
    )
    ends = docs.where(~held_out(F.col("doc_id"))).count()
    seen = words.where("trained > 0").agg(F.count("*"), F.sum("trained")).first()
    distinct, tokens = seen[0] + (ends > 0), (seen[1] or 0) + ends
    model, pieces = _pieces(vocabulary.value)
    counts = _piece_counts(words, vocabulary)
    for _ in range(rounds):
        counts = _piece_counts(words, vocabulary, spark.sparkContext.broadcast(counts))
    counts[model.eos_id()] += ends
    below = math.log10(tokens + distinct + 1)
    end_base = math.log10(ends + 1) - below
    end_score = math.log10(counts[model.eos_id()] + _SMOOTHING) - math.log10((counts + _SMOOTHING).sum())
    shared_counts = spark.sparkContext.broadcast(counts)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(_pieces(vocabulary.value)[1], shared_counts.value)
        for table in _gathered(batches):
            trained = table["trained"].to_numpy()
            values = {"known": trained > 0, "base": np.log10(trained + 1.0) - below, "score": lattice.log10(table["word"].to_pylist())}
            columns = [table["word"].combine_chunks(), table["uses"].combine_chunks(), *map(pa.array, values.values())]
            yield pa.record_batch(columns, ["word", "uses", *values])

    scores = words.mapInArrow(weighed, "word string, uses long, known boolean, base double, score double").checkpoint()
    top = scores.where(F.col("uses") >= _least_uses(scores, frequent)).select("word", "known", "base", "score").toArrow()
    shipped = spark.sparkContext.broadcast((top["word"].cast(pa.binary()).to_pylist(), *(top[c].to_numpy() for c in ("known", "base", "score"))))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, *values = shipped.value
        known, base, score = (np.append(v, 0) for v in values)  # the last is for words to be joined
        places = {word: k for k, word in enumerate(names)}
        rare = len(names)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    split = (text or b"").lower().split()
                    at = np.array([places.get(w, rare) for w in split], np.int64)
                    rows.append((len(split), known[at].sum(), base[at].sum(), score[at].sum(), [split[k] for k in np.flatnonzero(at == rare)]))
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                columns[-1] = columns[-1].cast(pa.list_(pa.string()))
                yield pa.record_batch([part.column("doc_id"), part.column("same"), *columns], ["doc_id", "same", "n", "n_known", "base", "total", "rare"])

    first = F.coalesce("at", F.lit(0)) == 0
    parts = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("same"))
        .mapInArrow(looked_up, "doc_id long, same long, n long, n_known long, base double, total double, rare array<string>")
        .select("doc_id", "same", "n", "n_known", "base", "total", F.posexplode_outer("rare").alias("at", "word"))
        # What was looked up goes with a document's first row. Without a word to join, a row gets a key that no word equals.
        .select("doc_id", "same", first.cast("long").alias("rows"), *(F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("n", "n_known", "base", "total")),
                F.coalesce("word", F.concat(F.lit(" "), F.xxhash64("doc_id", "same").cast("string"))).alias("word"))
    )
    joined = parts.join(scores.select("word", "known", F.col("base").alias("word_base"), "score"), "word", "left")
    sums = joined.groupBy("doc_id", "same").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"),
        F.sum(F.col("n_known") + F.coalesce(F.col("known").cast("long"), F.lit(0))).alias("n_known"),
        F.sum(F.col("base") + F.coalesce("word_base", F.lit(0.0))).alias("base"),
        F.sum(F.col("total") + F.coalesce("score", F.lit(0.0))).alias("total"),
    )
    each = lambda c: (F.col(c) / F.col("rows"))
    return sums.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        (each("n").cast("long") + 1).alias("n_tokens"),
        (each("n_known").cast("long") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (each("base") + end_base).alias("base_score"), (each("total") + end_score).alias("score"),
        F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy"),  # rows alike in id and text were summed
    ).drop("copy")
