"""Whitening of integer vectors: uncorrelated components of variance one.

Equal vectors are one group. Mean and covariance are fitted over the groups,
each weighted by its number of rows (or by one), from partial sums that every
task adds up for itself. Each different vector is projected once, and the
result is joined back to all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.groups import with_group
from cohortframe.llm.inputs import read, written

#: Components returned for each vector.
COMPONENTS = 32
#: Directions with less than this part of the whole variance have none: what is left there is rounding.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """``n`` vectors with the sums ``total`` were fitted; column i of ``axes`` gives component i."""

    n: int
    total: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.total / self.n) @ self.axes

    def deviation(self, vectors: np.ndarray) -> np.ndarray:
        """Sum over the dimensions of ``(n * x - total) ** 2`` as whole numbers of any size."""
        return ((vectors.astype(object) * self.n - self.total.astype(object)) ** 2).sum(axis=1)


def whole_numbers(vector: Column) -> Column:
    """``floor(64 * entry) + 1000000`` of each entry; null for a vector with an entry that is null or not finite."""
    entries = vector.cast("array<double>")
    missing = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~missing, F.transform(entries, lambda c: F.floor(c * 64) + 1_000_000))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(groups: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all groups of ``part(vectors, weights)``, an array of a fixed length; added up by tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            one = part(matrix(batch.column(0)), batch.column(1).to_numpy())
            total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total]})

    parts = groups.select("x", "weight").mapInArrow(add, f"part array<{kind}>")
    rows = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def fitted(groups: DataFrame, components: int) -> Whitening | None:
    """The whitening of ``groups`` (``x``, ``weight``); None if there are none."""
    sums = summed(groups, lambda x, w: np.append(w.sum(), w @ x), "long")
    if len(sums) < 2:
        return None
    n, total = int(sums[0]), sums[1:]

    def scatter(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - total / n
        return ((centred * w[:, None]).T @ centred).ravel()

    covariance = summed(groups, scatter, "double").reshape(len(total), -1) / n
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    some = variances > NO_VARIANCE * np.trace(covariance)
    return Whitening(n, total, axes[:, some] / np.sqrt(variances[some]), variances[some] / max(np.trace(covariance), 1e-300))


def whitened(vectors: DataFrame, id_column: str = "vec_id", components: int = COMPONENTS, weigh_rows: bool = True) -> DataFrame:
    """Whitened form of every vector ``x`` (array of long) of ``vectors``.

    Returns the id, ``n`` (fitted vectors), ``deviation`` (``sum((n * x - sums) ** 2)``
    as a whole number), ``whitened`` and ``explained`` (arrays by falling
    variance: the vector's components and their parts of the whole variance)
    and ``identity_error``: how far the covariance of all whitened vectors is
    from the identity at most.

    With ``weigh_rows`` equal vectors count as often as they occur, otherwise
    once. Rows come out as often as they go in, also those with a null id. A
    null vector, and one shorter than the longest, takes no part. There are no
    components in directions without variance: none at all if all vectors are
    equal. Other columns are ignored. An empty table gives an empty result.
    """
    schema = f"{id_column} {vectors.schema[id_column].dataType.simpleString()}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    keyed = vectors.where("x is not null").select(F.col(id_column).alias("id"), F.unhex(F.sha2(F.array_join("x", " "), 256)).alias("key"), "x")
    groups = keyed.groupBy("key").agg(F.first("x").alias("x"), F.count("*").alias("size"))
    groups = written(groups.withColumn("weight", F.col("size") if weigh_rows else F.lit(1).cast("long")), "different_vectors")
    longest = groups.agg(F.max(F.size("x"))).first()[0]
    groups = groups.where(F.size("x") == F.lit(longest or 0))
    fit = fitted(groups, components) if longest else None
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    count = fit.axes.shape[1]
    covariance = summed(groups, lambda x, w: ((fit(x) * w[:, None]).T @ fit(x)).ravel(), "double").reshape(count, count) / fit.n
    error = float(np.abs(covariance - np.eye(count)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(2))
            deviation = pa.array([Decimal(d) for d in fit.deviation(x)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), deviation, pa.array(list(fit(x)), pa.list_(pa.float64()))], ["key", "size", "deviation", "whitened"])

    projected = groups.select("key", "size", "x").mapInArrow(project, "key binary, size long, deviation decimal(38,0), whitened array<double>")
    found = with_group(keyed.select("id", "key"), projected, "key", "size")
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return found.select(
        F.col("id").alias(id_column), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each embedding and component. ``deviation`` is null where it exceeds 64 bits."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    found = whitened(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.element_at("explained", F.col("at") + 1).alias("explained"), "identity_error",
    )
