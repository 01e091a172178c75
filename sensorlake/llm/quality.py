"""Text quality by ordinal regression on graded ratings.

One weight per hashed text feature gives every text a score; ordered thresholds
turn it into the probability of each grade or better. A cumulative-link
(proportional odds) model is fitted to rated documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import read_table

BUCKETS = 1 << 18
#: Most rated documents that a model is fitted to, chosen by the hash of their id.
SAMPLE_ROWS = 20_000
EPOCHS, BATCH_ROWS, RATE, DECAY = 12, 256, 0.3, 1e-3
#: Features in a smaller share of the fitted rows are left out; they only fit noise.
LEAST_SHARE = 0.002

WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str) -> set[str]:
    """The distinct words of a text, and its shape: length, variety, capitals and symbols."""
    words = WORD.findall(text)
    lower = set(map(str.lower, words))
    letters = sum(map(len, words))
    capitals = sum(map(str.isupper, words))
    symbols = len(text) - letters - text.count(" ") - text.count("\n")
    tenths = lambda part, whole: int(10 * part / max(1, whole))
    shape = {
        f"length {len(words).bit_length()}",
        f"variety {len(words).bit_length() // 3} {tenths(len(lower), len(words))}",
        f"capitals {tenths(capitals, len(words))}",
        f"symbols {min(10, tenths(4 * symbols, letters))}",
    }
    return lower | shape


def _bucket(feature: str) -> int:
    return crc32(feature.encode()) % BUCKETS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  #: ascending, one between each two grades

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """The probability of every grade above the lowest or a better one, for each score."""
        return _sigmoid(scores[:, None] - self.thresholds[None])


def fit_grades(grades: np.ndarray, features: np.ndarray, sizes: np.ndarray) -> GradeModel:
    """Maximum likelihood by adaptive gradient steps.

    ``features`` holds the rows' feature buckets one after another, ``sizes`` their numbers.
    """
    common = np.bincount(features, minlength=BUCKETS)[features] >= max(2, LEAST_SHARE * len(grades))
    sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[common], minlength=len(sizes))
    features = features[common]
    levels = int(grades.max(initial=0)) + 1
    share = np.array([(grades >= k).mean() for k in range(1, levels)])
    thresholds = -np.log(np.clip(share, 1e-3, 1 - 1e-3) / (1 - np.clip(share, 1e-3, 1 - 1e-3)))
    weights, steps = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    random = np.random.default_rng(0)
    for epoch in range(EPOCHS if levels > 1 else 0):
        for rows in np.array_split(random.permutation(len(grades)), -(-len(grades) // BATCH_ROWS)):
            own = np.concatenate([features[starts[r] : starts[r + 1]] for r in rows])
            owner = np.repeat(np.arange(len(rows)), sizes[rows])
            score = np.bincount(owner, weights[own], len(rows))
            bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
            low, high = _sigmoid(score - bounds[grades[rows]]), _sigmoid(score - bounds[grades[rows] + 1])
            likely = np.maximum(low - high, 1e-9)
            slope = np.bincount(own, (1 - low - high)[owner], BUCKETS) - DECAY * len(rows) * weights
            steps += slope**2
            weights += RATE * slope / np.sqrt(steps)
            pull = np.bincount(grades[rows] + 1, high * (1 - high) / likely, levels + 1)
            pull -= np.bincount(grades[rows], low * (1 - low) / likely, levels + 1)
            thresholds = np.maximum.accumulate(thresholds + RATE / (1 + epoch) * pull[1:levels] / len(rows))
    return GradeModel(weights, thresholds)


def train_grades(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", rows: int = SAMPLE_ROWS) -> GradeModel:
    """A model of ``ratings``, fitted to at most ``rows`` of them.

    ``ratings`` has an id and a grade from 0 (worst) up. Ratings without a grade or document don't count.
    """
    rated = ratings.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(grade_col).cast("long").alias("grade"))
    sample = rated.orderBy(F.xxhash64("id"), "id", "grade").limit(rows)

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(map(_bucket, text_features(x.as_py()))) for x in texts], pa.list_(pa.int32()))

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The sample's size is bounded, so every task can have all of it.
    table = texts.join(F.broadcast(sample), "id").select("id", "grade", buckets("text").alias("features")).toArrow()
    table = table.sort_by([("id", "ascending"), ("grade", "ascending")]).combine_chunks()
    features = table["features"].combine_chunks() if len(table) else pa.array([], pa.list_(pa.int32()))
    return fit_grades(table["grade"].to_numpy(), features.flatten().to_numpy(), features.value_lengths().to_numpy())


def text_grade(model: GradeModel, text: Column) -> Column:
    """A struct of expected_grade and at_least, the probabilities of grade 1, 2, ... or better."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("expected_grade double, at_least array<double>")
    def grade(texts: pa.Array) -> pa.Array:
        model = shared.value
        known: dict[str, float] = {}
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts):
            own = text_features(text.as_py())
            if len(known) > 300_000:
                known.clear()
            for x in own.difference(known):
                known[x] = float(model.weights[_bucket(x)])
            scores[i] = sum(sorted(map(known.__getitem__, own)))
        tails = model.at_least(scores)
        lists = pa.array(list(tails), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), lists], ["expected_grade", "at_least"])

    return grade(F.coalesce(text, F.lit("")))


def select_by_grade(docs: DataFrame, model: GradeModel, text_col: str = "text", least_grade: int = 1, least_probability: float = 0.5) -> DataFrame:
    """``docs`` with expected_grade, at_least and kept.

    A row is kept if its text has ``least_grade`` or a better grade with
    ``least_probability``. Null texts are graded as empty ones. A model that
    knows no such grade keeps everything.
    """
    graded = docs.withColumn("__grade", text_grade(model, F.col(text_col)))
    tail = F.get("__grade.at_least", F.lit(least_grade - 1))
    return graded.withColumns(
        {
            "expected_grade": F.col("__grade.expected_grade"),
            "at_least": F.col("__grade.at_least"),
            "kept": F.coalesce(tail >= least_probability, F.lit(True)),
        }
    ).drop("__grade")


def label_grades(labels: DataFrame) -> DataFrame:
    """Yes-or-no labels as grades: 0 toxic, 1 of poor quality, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document, and whether it is kept as not toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_grades(docs, label_grades(read_table(spark, folder, "labels")))
    return select_by_grade(docs, model).drop("text")
