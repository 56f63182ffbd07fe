"""Document quality as an ordinal grade: cumulative-link regression on hashed text.

One weight per hashed word gives a document a single score s; ordered
thresholds t cut the score line into grades: P(grade <= k) = sigmoid(t_k - s).
All grades share the weights, so scarce grades learn from the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.llm.words import ALPHANUMERIC, byte_class, text_slices, words_of

# Runs of ASCII punctuation count as words of their own kind.
PUNCTUATION = byte_class(lambda b: 0x21 <= b <= 0x2F or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7E)
BUCKETS = 1 << 20
FEATURES = BUCKETS + 11


@dataclass
class GradeModel:
    """Weights of the hashed words and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= k) for every score and threshold k."""
        return _sigmoid(self.thresholds[None, :] - scores[:, None])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


# Texts whose features are held at a time.
SLICE_BYTES = 1 << 19
# Rated texts that a model is fitted on, at most.
SAMPLE = 20_000


def _features(column: pa.Array) -> list[np.ndarray]:
    """The distinct hashed words of each text, and marks for its share of words said twice in a row.

    A share of at least k tenths sets the marks BUCKETS + 1 to BUCKETS + k.
    """
    letters, marks = words_of(column, ALPHANUMERIC), words_of(column, PUNCTUATION)
    ids = [(w.hashes % np.uint64(BUCKETS)).astype(np.int32) for w in (letters, marks)]
    ids[1] ^= 1  # the same hash as a word and as punctuation never means the same
    again = np.concatenate([[0], np.cumsum(letters.hashes[1:] == letters.hashes[:-1]), [0]])
    out = []
    for i in range(len(letters)):
        a, b = letters.first[i], letters.first[i + 1]
        tenths = 10 * int(again[b - 1] - again[a]) // int(b - a) if b > a else 0
        words = np.concatenate([ids[0][a:b], ids[1][marks.first[i] : marks.first[i + 1]]])
        out.append(np.concatenate([np.unique(words), BUCKETS + np.arange(1, tenths + 1, dtype=np.int32)]))
    return out


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[first])


def _rated_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole, 1, limit=SLICE_BYTES)):
        features = pa.array([f.tobytes() for f in _features(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), features], names=["grade", "features"])


def sample_ratings(rated: DataFrame, grades: int, sample: int = SAMPLE) -> DataFrame:
    """The at most ``sample`` rows with a grade from 0 to ``grades`` - 1 that have the smallest hashes of their ids."""
    return rated.filter(F.col("grade").between(0, grades - 1)).orderBy(F.xxhash64("id"), "id").limit(sample)


def fit_grades(rated: DataFrame, grades: int, sample: int = SAMPLE, steps: int = 200, sparsity: float = 1e-4) -> GradeModel:
    """Fit on rated texts (id, text, grade), grades 0 to ``grades`` - 1.

    At most ``sample`` rows are used, those with the smallest hashes of their
    ids.  Rows without a grade are ignored.  Words in fewer than one of 1,000
    sampled texts (two at least) get no weight.  Without any rated text the
    model gives every document the highest grade.
    """
    chosen = sample_ratings(rated.select("id", "text", F.col("grade").cast("int").alias("grade")), grades, sample)
    rows = chosen.select("grade", "text").mapInArrow(_rated_features, "grade int, features binary").toArrow()
    grade = rows["grade"].to_numpy().astype(int)
    features = [np.frombuffer(f, np.int32) for f in rows["features"].to_pylist()]
    counts = np.bincount(grade, minlength=grades) + np.where(np.arange(grades) == grades - 1, 1.0, 1e-3)
    below = np.cumsum(counts)[:-1] / counts.sum()
    thresholds = np.log(below / (1 - below))
    weights = np.zeros(FEATURES)
    if not len(grade):
        return GradeModel(weights.astype(np.float32), thresholds)

    flat = np.concatenate(features)
    uses = np.bincount(flat, minlength=FEATURES)
    known = uses >= max(2, len(grade) // 1000)
    first = np.concatenate([[0], np.cumsum([known[f].sum() for f in features])])
    del rows, features
    words, place = np.flatnonzero(known), np.cumsum(known, dtype=np.int32) - 1
    flat = place[flat[known[flat]]]
    w, text = np.zeros(len(words)), np.repeat(np.arange(len(grade), dtype=np.int32), np.diff(first))
    # Adam on the mean log loss; weights shrink by ``sparsity``, which leaves those of rare chance words at 0.
    state = np.zeros((2, len(words) + grades - 1))
    for step in range(1, steps + 1):
        cumulative = _sigmoid(thresholds[None, :] - _sums(w[flat], first)[:, None])
        bounds = np.hstack([np.zeros((len(grade), 1)), cumulative, np.ones((len(grade), 1))])
        rows_at = np.arange(len(grade))
        low, high = bounds[rows_at, grade], bounds[rows_at, grade + 1]
        by_score = (1 - low - high) / len(grade)
        share = np.maximum(high - low, 1e-9) * len(grade)
        by_threshold = np.zeros(grades - 1)
        np.add.at(by_threshold, np.minimum(grade, grades - 2), np.where(grade < grades - 1, -high * (1 - high) / share, 0))
        np.add.at(by_threshold, np.maximum(grade - 1, 0), np.where(grade > 0, low * (1 - low) / share, 0))
        slope = np.concatenate([np.bincount(flat, by_score[text], len(words)), by_threshold])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        rate = 0.1 / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        move = rate * state[0] / (1 - 0.9**step)
        w -= move[: len(words)]
        w = np.sign(w) * np.maximum(np.abs(w) - sparsity * rate[: len(words)], 0)
        thresholds = np.sort(thresholds - move[len(words) :])
    weights[words] = w
    return GradeModel(weights.astype(np.float32), thresholds)


def grade_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """Add expected_grade and top_probability, P(highest grade), to documents with a text column.

    Whole texts are scored.  A null or empty text has no words and gets the
    scores of that.  Existing columns of these two names are replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)  # BUCKETS weights, 4 MB

    @F.arrow_udf("expected_grade double, top_probability double")
    def score(texts: pa.Array) -> pa.Array:
        model, scores = shared.value, []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), 0, limit=SLICE_BYTES):
            scores += [model.weights[f].sum(dtype=np.float64) for f in _features(part.column(0))]
        at_most = model.at_most(np.array(scores, np.float64))
        return pa.StructArray.from_arrays(
            [pa.array((1 - at_most).sum(axis=1)), pa.array(1 - at_most[:, -1])], names=["expected_grade", "top_probability"])

    rest = [documents[c] for c in documents.columns if c not in ("expected_grade", "top_probability")]
    graded = documents.select(*rest, score(F.col("text").cast("string")).alias("_grades"))
    return graded.select(*[c for c in graded.columns if c != "_grades"], "_grades.*")
