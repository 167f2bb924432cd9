"""Language identification with string kernels.

Two texts are alike as far as they have the same character runs: the kernel is
the number of different runs of one to three bytes that both have, divided by
the geometric mean of how many each has (a blended-spectrum presence kernel). A
text is compared with a few labelled landmark texts (the Nystroem method), and
one ridge regression per language turns these kernel values into scores. Whole
texts are scored in batches by matrix products.

Letters count with A-Z lower-cased; digits, signs and white space all count as
a space.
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
from reelstats.llm.text import byte_blocks

SAMPLE_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 24
RIDGE = 1e-2
UNDETERMINED = "und"

# Space is 0, a-z are 1 to 26 and bytes outside ASCII follow.
_SIGNS = np.zeros(256, np.int32)
_SIGNS[ord("a"): ord("z") + 1] = _SIGNS[ord("A"): ord("Z") + 1] = np.arange(1, 27)
_SIGNS[128:] = np.arange(27, 155)
_N_SIGNS = 155
_N_RUNS = _N_SIGNS + _N_SIGNS**2 + _N_SIGNS**3


def _runs(offsets: np.ndarray, raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and code of all runs of one, two and three bytes."""
    signs = _SIGNS[raw]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    code, base = signs, 0
    for length in (1, 2, 3):
        if length > 1:
            code = code[: len(signs) - length + 1] * _N_SIGNS + signs[length - 1:]
        inside = text[: len(code)] == text[length - 1:]
        yield text[: len(code)][inside], code[inside] + base
        base += _N_SIGNS**length


@dataclass
class Model:
    """Landmark texts as rows over the runs that occur in them, and the regression weights."""

    languages: list[str]
    column: np.ndarray  # of each run; the last column takes the runs that no landmark has
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, offsets: np.ndarray, raw: np.ndarray) -> np.ndarray:
        width = self.landmarks.shape[1] + 1
        present = np.zeros((len(offsets) - 1) * width, np.float32)
        for text, run in _runs(offsets, raw):
            present[text * width + self.column[run]] = 1
        present = present.reshape(-1, width)[:, :-1]
        sizes = np.sqrt(np.maximum(present.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(self.landmarks.sum(axis=1), 1))
        return present @ self.landmarks.T / sizes

    def scores(self, offsets: np.ndarray, raw: np.ndarray) -> np.ndarray:
        return self.kernel(offsets, raw) @ self.weights


def fit(texts: list[str], languages: list[str], landmarks_per_language: int = LANDMARKS_PER_LANGUAGE, ridge: float = RIDGE) -> Model:
    """Fit a model on labelled texts; the first texts of each language are its landmarks."""
    names = sorted(set(languages))
    chosen = [i for name in names for i in [i for i, x in enumerate(languages) if x == name][:landmarks_per_language]]
    marks = pa.array([texts[i] for i in chosen], pa.string())
    column = np.zeros(_N_RUNS, np.int32)
    for _, offsets, raw in byte_blocks(marks):
        for _, run in _runs(offsets, raw):
            column[run] = 1
    found = np.flatnonzero(column)
    column[:] = len(found)
    column[found] = np.arange(len(found))
    rows = np.zeros((len(chosen), len(found) + 1), np.float32)
    for first, offsets, raw in byte_blocks(marks):
        for text, run in _runs(offsets, raw):
            rows[first + text, column[run]] = 1
    model = Model(names, column, rows[:, :-1], np.zeros((len(chosen), len(names)), np.float32))
    seen = np.concatenate([model.kernel(o, r) for _, o, r in byte_blocks(pa.array(texts, pa.string()))]).astype(np.float64)
    between = seen[chosen]
    wanted = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    weights = np.linalg.solve(seen.T @ seen + ridge * between + 1e-6 * np.eye(len(chosen)), seen.T @ wanted)
    model.weights = weights.astype(np.float32)
    return model


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """A model from ``labelled`` (doc_id, text, lang), or None without any labelled text.

    It is fitted on the driver, on a sample of about ``per_language`` texts of
    each language; rows without a text or a language are no examples.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = sample_per_class(usable.select("doc_id", "text", "lang"), "lang", per_language).collect()
    rows.sort(key=lambda row: (row.lang, str(row.doc_id), row.text))
    return fit([row.text for row in rows], [row.lang for row in rows]) if rows else None


def identify(documents: DataFrame, model: Model | None, column: str = "text") -> DataFrame:
    """The columns of ``documents`` with ``lang_pred`` and ``lang_score`` (0 to 1).

    A null text or one without a letter is ``und`` with score 0, and so is every
    text if there is no model. Columns with the new names are replaced.
    """
    made = ("lang_pred", "lang_score")
    kept = [f for f in documents.schema.fields if f.name.lower() not in made]
    names = [f.name for f in kept]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            languages, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            for first, offsets, raw in byte_blocks(batch.column(names.index(column))) if model else ():
                found = model.scores(offsets, raw)
                best = found.argmax(axis=1)
                scores[first: first + len(best)] = np.clip((found[np.arange(len(best)), best] + 1) / 2, 0, 1)
                languages[first: first + len(best)] = [model.languages[i] for i in best]
            columns = [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *made])

    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    found = documents.select([F.col(f"`{n}`") for n in names]).mapInArrow(run, schema)
    has_letter = F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(F.lit(UNDETERMINED)),
        "lang_score": F.when(has_letter, F.col("lang_score")).otherwise(F.lit(0.0)),
    })
