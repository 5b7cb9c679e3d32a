"""Quality grades by ordinal cumulative-link regression on hashed text.

All grades share one weight per hashed feature; ordered thresholds cut the
score into grades: P(grade <= k) = sigmoid(threshold[k] - score). The model is
fitted on a bounded sample of rated documents and then scores every document
whole, giving the expected grade and the probability of the top grade.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.inputs import read, written

#: Features are hashed to this many weights; rated documents to fit on, at most; standard deviations above chance that a feature needs in some grade.
WEIGHTS, FIT_ROWS, SURPRISE = 1 << 18, 12_000, 5.0
#: Words count by so many first letters, which their inflected forms share, and by all that follows.
STEM = 5
#: Longer runs of letters, such as sentences in scripts without spaces, count by all their pieces of PIECE letters.
LONG, PIECE = 24, 3
WORDS_AND_SIGNS = re.compile(r"\w+|[^\w\s]+")


def features(text: str | None) -> np.ndarray:
    """Hashed word stems, endings and runs of signs of a text, each once, and how many tenths of its words repeat the one before."""
    words = WORDS_AND_SIGNS.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.int32)
    same = sum(map(str.__eq__, words, words[1:])) * 10 // len(words)
    distinct = set(words)
    for w in [w for w in distinct if len(w) > LONG]:
        distinct.remove(w)
        distinct.update(w[at : at + PIECE] for at in range(len(w) - PIECE + 1))
    distinct = {w[:STEM] for w in distinct} | {f"-{w[STEM:]}" for w in distinct if len(w) > STEM}
    if len(words) >= 20:
        distinct.add(f"repeated {same}")
    return np.fromiter({zlib.crc32(w.encode("utf-8", "replace")) % WEIGHTS for w in distinct}, np.int32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Weights of the features and the ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: str | None) -> float:
        return float(self.weights[features(text)].sum())

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold k."""
        return sigmoid(scores[:, None] - self.thresholds)


def telling(texts: list[np.ndarray], grades: np.ndarray, levels: int) -> np.ndarray:
    """Which features come far more often in some grade than chance allows; the others would only add noise."""
    lengths = np.array([len(t) for t in texts])
    counts = np.zeros((levels + 1, WEIGHTS))
    np.add.at(counts, (np.repeat(grades, lengths), np.concatenate(texts)), 1)
    expected = counts.sum(0) * np.bincount(grades, lengths, levels + 1)[:, None] / max(lengths.sum(), 1)
    return ((counts - expected) / np.sqrt(expected + 1)).max(0) >= SURPRISE


def fit(texts: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by ever smaller gradient steps with momentum, from features and grades 0 to ``levels``.

    A grade that no text has is unlikely for all. Without any texts nothing
    speaks against the top grade, so every document has it.
    """
    if not len(grades):
        return OrdinalModel(np.zeros(WEIGHTS, np.float32), np.full(levels, -np.inf))
    seen = telling(texts, grades, levels)
    texts = [t[seen[t]] for t in texts]
    column, row = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    # thresholds: the first one, then positive gaps
    share = np.clip([(grades <= k).mean() for k in range(levels)], 0.001, 0.999)
    cuts = np.log(share / (1 - share))
    at = np.concatenate([np.zeros(WEIGHTS), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.1))])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    n = np.arange(len(grades))
    for step in range(1, steps + 1):
        gaps = np.exp(at[WEIGHTS + 1 :])
        cuts = at[WEIGHTS] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, at[column], len(grades))
        below = np.column_stack([np.zeros(len(grades)), sigmoid(cuts - score[:, None]), np.ones(len(grades))])
        high, low = below[n, grades + 1], below[n, grades]
        chance = np.maximum(high - low, 1e-9)
        to_score = (high + low - 1) / len(grades)
        to_cuts = np.zeros(levels + 2)
        np.add.at(to_cuts, grades + 1, high * (1 - high) / chance / len(grades))
        np.add.at(to_cuts, grades, -low * (1 - low) / chance / len(grades))
        after = np.cumsum(to_cuts[1:-1][::-1])[::-1]  # a gap moves all thresholds above it
        slope = np.concatenate([np.bincount(column, to_score[row], WEIGHTS) - decay * at[:WEIGHTS], after[:1], after[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at += rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = at[WEIGHTS] + np.concatenate([[0], np.cumsum(np.exp(at[WEIGHTS + 1 :]))])
    return OrdinalModel(at[:WEIGHTS].astype(np.float32), cuts)


def fit_on(docs: DataFrame, ratings: DataFrame, levels: int, id_column: str = "doc_id", text_column: str = "text", grade_column: str = "grade") -> OrdinalModel:
    """Fit on at most FIT_ROWS rated documents, picked by a hash of their ids, with grades from 0 to ``levels``.

    Ratings without an id or grade, and those of unknown documents, are left out.
    """
    rated = ratings.select(F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")).dropna()
    picked = written(rated.orderBy(F.xxhash64("id"), "id", "grade").limit(FIT_ROWS), "ratings")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [features(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["grade", "features"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = texts.join(picked, "id").select("grade", "text").mapInArrow(hashed, "grade int, features binary").toPandas()
    return fit([np.frombuffer(f, np.int32) for f in rows["features"]], rows["grade"].to_numpy(int), levels)


def graded(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``top_probability`` to every row of ``docs``.

    A null or empty text has no features and gets the grade that is likely
    without knowing the text. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<expected_grade: double, top_probability: double>")
    def grade(texts):
        import pandas as pd

        tails = shared.value.tails(np.array([shared.value.score(t) for t in texts]))
        return pd.DataFrame({"expected_grade": tails.sum(1), "top_probability": tails[:, -1]})

    found = grade(F.col(text_column).cast("string"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("expected_grade", "top_probability")]
    return docs.select(*kept, found.alias("_grade")).select(*kept, "_grade.*")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> OrdinalModel:
    """Fit on the labels: toxic texts have grade 0, texts of low quality 1, and good ones 2."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return fit_on(docs, read(spark, data_dir, "labels").withColumn("grade", grade), levels=2)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are more likely of the top grade than of a lower one.

    Null and empty texts are judged by what is usual. Repeated rows share their
    fate; all columns stay. Without labels every document stays.
    """
    scored = graded(docs, quality_model(spark, docs, data_dir))
    return scored.where(F.col("top_probability") >= 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability of the top grade, and whether to keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = graded(docs, quality_model(spark, docs, data_dir))
    return found.select("doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("keep"))
