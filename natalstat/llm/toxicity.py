"""Toxic documents by a chain of linear classifiers.

The chain predicts one category after another. Each model sees a document's words and the
probabilities that the models before it gave. Those are trained in folds, so that in training a later
model meets earlier probabilities for documents that the earlier model has not seen, as in use.

A word counts once a document, however often it occurs. Its features are itself and its beginning,
which inflected forms share. Only features that tell the classes apart get a weight, so a long
document doesn't add up noise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstat.operators.sizing import broadcast_small

# The labelled documents to learn from: so many at most, none longer than so many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 6000, 20_000
FEATURES, FOLDS, BEGINNING = 1500, 4, 5
_WORD = re.compile(r"[^\W\d_]+")
_HELD_WORDS = 500_000


def features(word: str) -> list[str]:
    return [word, word[:BEGINNING] + "-"] if len(word) > BEGINNING else [word]


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class Linear:
    """Logistic regression on the presence of chosen features and on a few numbers."""

    weights: dict[str, float] = field(default_factory=dict)
    extra: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0

    def probability(self, sums: np.ndarray, extra: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sums + extra @ self.extra + self.bias, -30, 30)))


def _chosen(documents: list[np.ndarray], truth: np.ndarray, size: int) -> np.ndarray:
    """The features whose presence depends most on the class."""
    classes = [[d for d, t in zip(documents, truth, strict=True) if t == label] for label in (False, True)]
    n = [max(1, len(c)) for c in classes]
    there = [np.bincount(np.concatenate(c), minlength=size) if c else np.zeros(size) for c in classes]
    shared = (there[0] + there[1]) / sum(n)
    spread = np.sqrt(shared * (1 - shared) * (1 / n[0] + 1 / n[1])) + 1e-9
    strength = np.where(there[0] + there[1] >= 3, np.abs(there[1] / n[1] - there[0] / n[0]) / spread, 0)
    order = np.argsort(-strength, kind="stable")[:FEATURES]
    return order[strength[order] > 3]


def fit(documents: list[np.ndarray], extra: np.ndarray, truth: np.ndarray, names: list[str], steps: int = 150, penalty: float = 1e-3) -> Linear:
    """Accelerated gradient descent on the penalised log-likelihood, both classes weighing the same.

    ``documents`` holds places in ``names``.
    """
    chosen = _chosen(documents, truth, len(names))
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(documents), len(chosen) + extra.shape[1] + 1), np.float32)
    for row, doc in enumerate(documents):
        at = place[doc]
        x[row, at[at >= 0]] = 1
    x[:, len(chosen) : -1], x[:, -1] = extra, 1
    weight = np.where(truth, 0.5 / max(1, truth.sum()), 0.5 / max(1, (~truth).sum())).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):  # the greatest curvature bounds the step
        v = x.T @ (weight * (x @ v))
        v /= max(np.linalg.norm(v), 1e-12)
    step = 1 / (0.3 * float(v @ (x.T @ (weight * (x @ v)))) + penalty)
    w = last = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        slope = x.T @ (weight * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - truth).astype(np.float32)) + penalty * ahead
        last, w = w, ahead - step * slope
    weights = dict(zip((names[k] for k in chosen), w[: len(chosen)].tolist(), strict=True))
    return Linear(weights, w[len(chosen) : -1].astype(float), float(w[-1]))


def _applied(model: Linear, documents: list[np.ndarray], extra: np.ndarray, names: list[str]) -> np.ndarray:
    weights = np.array([model.weights.get(n, 0.0) for n in names])
    return model.probability(np.array([weights[d].sum() for d in documents]), extra)


def fit_chain(texts: list[str], labels: np.ndarray) -> tuple[list[Linear], np.ndarray]:
    """One model a column of ``labels``, and the probabilities they give to documents outside their folds."""
    found: dict[str, int] = {}
    documents = []
    for text in texts:
        own = {f for w in words_of(text) for f in features(w)}
        documents.append(np.array([found.setdefault(f, len(found)) for f in sorted(own)], np.int64))
    names = list(found)
    outside = np.zeros(labels.shape)
    fold = np.arange(len(documents)) % FOLDS
    models = []
    for k in range(labels.shape[1]):
        earlier, truth = outside[:, :k], labels[:, k].astype(bool)
        for f in range(FOLDS):
            learn, rest = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            model = fit([documents[i] for i in learn], earlier[learn], truth[learn], names)
            outside[rest, k] = _applied(model, [documents[i] for i in rest], earlier[rest], names)
        models.append(fit(documents, earlier, truth, names))
    return models, outside


def category_probabilities(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic")) -> DataFrame:
    """``doc_id`` and a probability ``p_<category>`` each, for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and the categories as 0 or 1; rows with a null are not learned from. Null and
    empty texts have no words. Without labelled documents every probability is one half.
    """
    known = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *(F.col(c).cast("int").alias(f"_{c}") for c in categories))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = (
        docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARACTERS)
        .join(broadcast_small(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").toArrow()
    )
    texts = sample["text"].to_pylist()
    truth = np.stack([sample[f"_{c}"].to_numpy() for c in categories], 1) if len(texts) else np.zeros((0, len(categories)))
    models = fit_chain(texts, truth)[0] if len(texts) else [Linear(extra=np.zeros(k)) for k in range(len(categories))]
    shipped = docs.sparkSession.sparkContext.broadcast(models)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shipped.value
        held: dict[str, int] = {}  # words by their weights' place
        own = [np.zeros(len(models))]

        def place(word: str) -> int:
            weights = np.array([sum(m.weights.get(f, 0.0) for f in features(word)) for m in models])
            held[word] = len(own) if weights.any() else 0
            if held[word]:
                own.append(weights)
            return held[word]

        for batch in batches:
            sums = np.zeros((batch.num_rows, len(models)))
            for k, text in enumerate(batch.column("text")):
                words = words_of(text.as_py())
                used = [p for w in words if (p := held[w] if w in held else place(w))]
                sums[k] = sum((own[p] for p in sorted(used)), own[0])
                if len(held) > _HELD_WORDS:
                    held.clear()
                    del own[1:]
            out = np.zeros(sums.shape)
            for k, model in enumerate(models):
                out[:, k] = model.probability(sums[:, k], out[:, :k])
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, out.T)], ["doc_id", *(f"p_{c}" for c in categories)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, " + ", ".join(f"p_{c} double" for c in categories))


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose probability of being toxic is over the threshold."""
    return category_probabilities(docs, labels).where(F.col("p_toxic") > threshold)
