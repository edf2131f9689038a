"""Ordinal quality ratings by a cumulative-link model on hashed words.

One weight per hashed word, shared by all grades, gives a text its score; the
chance of a grade of at most k is the logistic function of threshold k less the
score, with thresholds in rising order. The model gives the expected grade and
the probability of reaching the top grade, by which documents are selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm.language_id import held_out
from atlaspark.llm.text_arrays import pieces, utf8_column, word_hashes
from atlaspark.sources.tables import load

#: Number of weights; words share them by hash.
WEIGHTS = 1 << 16
#: Expected number of rated documents that the model is fitted on (all, where there are fewer).
FIT_DOCUMENTS = 6000
#: Probability of the top grade from which a document is selected.
SELECT_FROM = 0.5
#: A hashed word needs so many fitted texts to have a weight; in fewer it would tell texts apart, not grades.
MIN_TEXTS = 10
STEPS = 120
RATE = 0.05
SHRINK = 1e-3

# White space; letters, digits and all beyond ASCII; other marks. A run of one kind is a word.
_KINDS = np.array([0 if b in (9, 10, 11, 12, 13, 32) else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass(frozen=True)
class RatingModel:
    weights: np.ndarray
    thresholds: np.ndarray  # one fewer than grades

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade of at most k, for all grades but the last: (texts, thresholds)."""
        return 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -40, 40)))


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weights that each text's different words use, and their offsets by text.

    A word right after itself counts as one more word, the same for all.
    """
    words, ends = word_hashes(_LOWER[data], offsets, _KINDS)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
    words, text = np.concatenate([words, np.zeros(len(again), np.uint64)]), np.concatenate([text, text[again]])
    slots = np.unique(text * WEIGHTS + (words >> np.uint64(48)).astype(np.int64))
    return slots % WEIGHTS, np.searchsorted(slots, np.arange(len(ends)) * WEIGHTS)


def fit_model(slots: np.ndarray, offsets: np.ndarray, grades: np.ndarray, n_grades: int, min_texts: int = MIN_TEXTS) -> RatingModel:
    """Maximum likelihood with a little shrinkage, by Adam on all texts at once."""
    n = len(grades)
    text = np.repeat(np.arange(n), np.diff(offsets))
    common = (np.bincount(slots, minlength=WEIGHTS) >= min_texts)[slots]
    slots, text = slots[common], text[common]
    reached = np.bincount(grades, minlength=n_grades).cumsum()[:-1]
    start = np.log((reached + 1) / (n - reached + 1))
    # Thresholds are a first one and the logs of the gaps to the next.
    values = np.concatenate([np.zeros(WEIGHTS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, gaps = values[:WEIGHTS], np.exp(values[WEIGHTS + 1 :])
        model = RatingModel(weights, values[WEIGHTS] + np.concatenate([[0.0], np.cumsum(gaps)]))
        below = np.hstack([np.zeros((n, 1)), model.at_most(np.bincount(text, weights[slots], n)), np.ones((n, 1))])
        low, high = below[np.arange(n), grades], below[np.arange(n), grades + 1]
        chance = np.maximum(high - low, 1e-12)
        by_high, by_low = high * (1 - high) / chance, low * (1 - low) / chance
        by_threshold = np.bincount(grades, -by_high, n_grades)[:-1] + np.bincount(grades, by_low, n_grades)[1:]
        gradient = np.concatenate(
            [
                np.bincount(slots, (by_high - by_low)[text], WEIGHTS) / n + SHRINK * weights,
                [by_threshold.sum() / n],
                by_threshold[::-1].cumsum()[::-1][1:] * gaps / n,
            ]
        )
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        values = values - RATE * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return model


def learn_ratings(docs: DataFrame, ratings: DataFrame, n_grades: int, fit_documents: int = FIT_DOCUMENTS) -> RatingModel:
    """Fit on ``ratings`` (doc_id, grade from 0) of ``docs`` (doc_id, text).

    Ratings without id or grade, or of no document, teach nothing; of several
    ratings or texts of one id, one is used.
    """
    ratings = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    total = max(ratings.count(), 1)
    # A sample of a bounded number of ratings, so it may be sent to all tasks.
    sample = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, fit_documents / total) * (1 << 30))))

    @F.arrow_udf("array<int>")
    def used(texts: pa.Array) -> pa.Array:
        found = [word_slots(part, ends) for _, _, part, ends in pieces(*utf8_column(texts))]
        counts = np.concatenate([[0], *(np.diff(ends) for _, ends in found)]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(counts), pa.array(np.concatenate([s for s, _ in found] or [[]]).astype(np.int32)))

    rated = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "grade", used("text").alias("slots"))
    rated = rated.groupBy("doc_id", "grade").agg(F.min("slots").alias("slots")).orderBy("doc_id").toArrow()
    if not len(rated):
        return RatingModel(np.zeros(WEIGHTS), np.zeros(n_grades - 1))
    slots = rated["slots"].combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy())])
    return fit_model(slots.flatten().to_numpy(), offsets, rated["grade"].to_numpy().astype(np.int64), n_grades)


def rating_of(spark: SparkSession, model: RatingModel, text: str = "text") -> Column:
    """expected_grade and top_probability of each whole text (null: as if empty)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("expected_grade double, top_probability double")
    def rate(texts: pa.Array) -> pa.Array:
        model = shared.value
        scores = [np.empty(0)]
        for _, _, part, ends in pieces(*utf8_column(texts)):
            slots, offsets = word_slots(part, ends)
            sums = np.concatenate([[0.0], np.cumsum(model.weights[slots])])
            scores.append(sums[offsets[1:]] - sums[offsets[:-1]])
        below = model.at_most(np.concatenate(scores))
        return pa.StructArray.from_arrays([pa.array((1 - below).sum(1)), pa.array(1 - below[:, -1])], ["expected_grade", "top_probability"])

    return rate(F.col(text))


def rate_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is selected.

    Grades come from the labels: 0 for toxic text, 1 for poor text, 2 for good
    text. The held-out fifth of documents teaches nothing.
    """
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    labels = load(spark, base_dir, "labels").where(~held_out()).select("doc_id", grade.alias("grade"))
    model = learn_ratings(docs, labels, 3)
    rated = docs.select("doc_id", held_out().alias("held_out"), rating_of(spark, model).alias("rating")).select("doc_id", "held_out", "rating.*")
    return rated.withColumn("selected", F.col("top_probability") >= SELECT_FROM)
