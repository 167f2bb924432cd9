"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another. Each is a logistic regression
over the words of a text, the first four and the first five bytes of each word
(which catch inflected forms), and the probabilities of the earlier categories.
For training, these probabilities come from models that have not seen the text:
the examples are dealt into folds, and each fold is predicted by a model fitted
on the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.sampling import sample_per_class
from reelstats.llm.text import ALPHANUMERIC, word_blocks

# Examples for fitting, for each combination of categories.
SAMPLE_PER_CLASS = 2000
FOLDS = 3
# A feature needs this many example texts.
MIN_TEXTS = 8
STEPS = 50
# Features whose slope stays below this get no weight (an L1 penalty).
PENALTY = 5e-4
# Features whose weights are all smaller are left out of the fitted chain.
LEAST_WEIGHT = 0.05
SLOT_BITS = 20


def text_features(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The different features of each text; with ``wanted``, few besides these."""
    slots = np.full(1 << SLOT_BITS, wanted is None)
    if wanted is not None:
        slots[wanted & np.uint64((1 << SLOT_BITS) - 1)] = True
    for block in word_blocks(column, ALPHANUMERIC, prefixes=(4, 5)):
        found = []
        for codes in (block.codes, *block.starts):
            at = np.flatnonzero(slots[codes & np.uint64((1 << SLOT_BITS) - 1)])
            found.append((codes[at], np.searchsorted(at, block.bounds)))
        for i in range(block.n_rows):
            yield np.unique(np.concatenate([codes[bounds[i]: bounds[i + 1]] for codes, bounds in found]))


@dataclass
class Examples:
    """Texts as lists of feature positions, with the probabilities of earlier categories."""

    bounds: np.ndarray
    features: np.ndarray
    n_features: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.features])])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(examples: Examples, earlier: np.ndarray, wanted: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression on the rows ``used``: feature weights; weights of earlier categories and bias."""
    rows = np.repeat(np.arange(len(wanted)), np.diff(examples.bounds))
    dense = np.hstack([earlier, np.ones((len(wanted), 1))])
    weights, rest = np.zeros(examples.n_features), np.zeros(dense.shape[1])
    seen, seen_rest = np.full_like(weights, 1e-8), np.full_like(rest, 1e-8)
    share = used / max(1, used.sum())
    for _ in range(STEPS):
        error = (_probability(examples.sums(weights) + dense @ rest) - wanted) * share
        slope = np.bincount(examples.features, error[rows], examples.n_features)
        slope_rest = dense.T @ error
        seen += slope**2
        seen_rest += slope_rest**2
        pace = 0.3 / np.sqrt(seen)
        weights -= pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * PENALTY, 0)
        rest -= 0.3 * slope_rest / np.sqrt(seen_rest)
    return weights, rest


@dataclass
class Chain:
    categories: list[str]
    features: np.ndarray  # sorted
    weights: np.ndarray  # categories x features
    rest: list[np.ndarray]

    def predict(self, features: np.ndarray) -> list[float]:
        at = np.minimum(np.searchsorted(self.features, features), max(0, len(self.features) - 1))
        sums = self.weights[:, at[self.features[at] == features]].sum(axis=1) if len(self.features) else np.zeros(len(self.categories))
        found: list[float] = []
        for total, rest in zip(sums, self.rest):
            found.append(float(_probability(total + np.dot(rest, [*found, 1.0]))))
        return found


def fit(features: list[np.ndarray], wanted: np.ndarray, categories: list[str], folds: int = FOLDS) -> Chain:
    """Fit the chain on texts given by their features; ``wanted`` is 0 or 1 for each text and category."""
    sizes = [len(x) for x in features]
    known, codes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *features]), return_inverse=True, return_counts=True)
    frequent = counts >= MIN_TEXTS
    place = np.cumsum(frequent) - 1
    kept = frequent[codes]
    owner = np.repeat(np.arange(len(features)), sizes)[kept]
    examples = Examples(np.searchsorted(owner, np.arange(len(features) + 1)), place[codes[kept]], int(frequent.sum()))
    fold = np.arange(len(features)) % folds
    earlier = np.zeros((len(features), 0))
    weights, rests = [], []
    for i in range(len(categories)):
        w, rest = _fit(examples, earlier, wanted[:, i], np.ones(len(features)))
        weights.append(w)
        rests.append(rest)
        if i + 1 < len(categories):
            unseen = np.zeros(len(features))
            for k in range(folds):
                w, rest = _fit(examples, earlier, wanted[:, i], (fold != k).astype(float))
                guess = _probability(examples.sums(w) + np.hstack([earlier, np.ones((len(features), 1))]) @ rest)
                unseen[fold == k] = guess[fold == k]
            earlier = np.hstack([earlier, unseen[:, None]])
    strong = np.abs(weights).max(axis=0) >= LEAST_WEIGHT
    return Chain(categories, known[frequent][strong], np.array(weights)[:, strong], rests)


def train(documents: DataFrame, labels: DataFrame, categories: list[str], per_class: int = SAMPLE_PER_CLASS) -> Chain:
    """Fit a chain for 0/1 columns of ``labels``, in this order.

    It is fitted on the driver on a sample of about ``per_class`` documents of
    each combination of labels. Rows with a null label are no examples; a
    document that is labelled repeatedly counts once. Without examples every
    probability is one half.
    """
    complete = labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"])
    complete = complete.select("doc_id", F.array(*[F.col(c).cast("int") for c in categories]).alias("wanted"))
    chosen = sample_per_class(complete, "wanted", per_class)
    # The examples number at most ``per_class`` for each combination of labels, so that no text is shuffled.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "wanted", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([x.tobytes() for x in text_features(batch.column(2))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], features], names=["doc_id", "wanted", "features"])

    rows = texts.mapInArrow(run, T.StructType([*texts.schema.fields[:2], T.StructField("features", T.BinaryType())])).collect()
    rows.sort(key=lambda row: (row.doc_id, row.features))
    wanted = np.array([row.wanted for row in rows], float).reshape(-1, len(categories))
    return fit([np.frombuffer(row.features, np.uint64) for row in rows], wanted, categories)


def score(documents: DataFrame, chain: Chain, column: str = "text") -> DataFrame:
    """The columns of ``documents`` except the text, with ``p_<category>`` for each category.

    Whole texts are scored, each row by itself; a null or empty text gets the
    probabilities of a text without words. Columns with the new names are replaced.
    """
    made = [f"p_{category}" for category in chain.categories]
    kept = [f for f in documents.schema.fields if f.name != column and f.name.lower() not in made]
    names = [f.name for f in kept]
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([shared.value.predict(x) for x in text_features(batch.column(0), shared.value.features)]).reshape(-1, len(made))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *[pa.array(found[:, i]) for i in range(len(made))]], names=[*names, *made])

    schema = T.StructType([*kept, *[T.StructField(name, T.DoubleType()) for name in made]])
    return documents.select(F.col(column), *[F.col(f"`{n}`") for n in names]).mapInArrow(run, schema)
