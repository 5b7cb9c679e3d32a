"""Exact search for the highest inner products with a pivot-distance index.

Every vector gets one more component that makes all lengths equal; then the
highest inner product is the smallest distance. Each vector is keyed by its
nearest pivot and its distance to it, and cells (a pivot and a range of
distances, an annulus) hold the vectors in blocks. A query first searches the
annuli around its own distance to its nearest pivot, which gives it a score to
beat. By the triangle inequality no vector of an annulus can be nearer than the
gap between the query's distance to the pivot and the annulus, so the query
then visits only the annuli that could still hold a better one. Nothing is
skipped that could belong to the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortframe.llm.inputs import read, written

#: Bounds of the index: pivots, annuli of a pivot, vectors that pivots are picked from, vectors in a block.
PIVOTS, ANNULI, PIVOT_SAMPLE, BLOCK = 64, 16, 4096, 2048


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.int64) for v in column]) if len(column) else np.zeros((0, 1), np.int64)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products; by way of doubles where these hold every sum exactly."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    most = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    return (left.astype(float) @ right.astype(float).T).astype(np.int64) if most < 2**53 else left @ right.T


def quantized(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``vec`` (packed 64-bit integers) and ``norm2``; vectors with null or non-finite components are left out."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [np.floor(scale * np.asarray(v, float)).astype(np.int64) for v in batch["vec"]]
            yield pd.DataFrame({"id": batch["id"], "vec": [v.tobytes() for v in whole], "norm2": [float((v.astype(float) ** 2).sum()) for v in whole]})

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vec") > 0) & finite).mapInPandas(pack, "id long, vec binary, norm2 double")


def picked_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to PIVOTS vectors far from each other, from a fixed number of vectors in hash order."""
    sample = matrix(vectors.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).select("vec").toPandas()["vec"]).astype(float)
    picked, gap = [0], np.full(len(sample), np.inf)
    while len(picked) < min(PIVOTS, len(sample)):
        gap = np.minimum(gap, ((sample - sample[picked[-1]]) ** 2).sum(1))
        if gap.max() == 0:
            break
        picked.append(int(gap.argmax()))
    return sample[picked]


def top_inner_products(
    vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` highest scores of each query among all other rows: ``query_id, rank, <id_column>, score``.

    ``is_query`` is a condition on the column ``id``. Components are turned
    into ``floor(scale * x)``; ties go to the smaller id. Vectors must have one
    length. A query with fewer than ``k`` other rows gets them all; without
    vectors the result is empty. Repeated ids count as separate rows, none of
    which meets a query of its own id.
    """
    spark = vectors.sparkSession
    rows = written(quantized(vectors, scale, id_column, vector_column), "vectors")
    out = f"query_id long, rank int, {id_column} long, score long"
    largest = rows.agg(F.max("norm2")).first()[0]
    if largest is None:
        return spark.createDataFrame([], out)
    pivots = picked_pivots(rows)
    pivot_norm2 = (pivots**2).sum(1)
    lift = np.sqrt(np.maximum(largest - pivot_norm2, 0))

    def pivot_distances(batch: pd.DataFrame, lifted: bool) -> np.ndarray:
        """Distances to the pivots in the space where all vectors have one length; queries lie on its floor."""
        own = np.sqrt(np.maximum(largest - batch["norm2"].to_numpy(), 0)) if lifted else np.zeros(len(batch))
        flat = batch["norm2"].to_numpy()[:, None] + pivot_norm2 - 2 * matrix(batch["vec"]).astype(float) @ pivots.T
        return np.sqrt(np.maximum(flat + (own[:, None] - lift) ** 2, 0))

    width = 2 * np.sqrt(largest) / ANNULI + 1e-9

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = pivot_distances(batch, True)
            nearest = away.argmin(1)
            distance = away[np.arange(len(batch)), nearest]
            yield pd.DataFrame({"cell": nearest * ANNULI + np.minimum(distance // width, ANNULI - 1).astype(int), "distance": distance, "id": batch["id"], "vec": batch["vec"]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of one cell each; rows come sorted by cell, and a large cell fills many blocks."""
        for batch in batches:
            for cell, own in batch.groupby("cell", sort=False):
                for at in range(0, len(own), BLOCK):
                    some = own.iloc[at : at + BLOCK]
                    yield pd.DataFrame({"cell": [cell], "near": [some["distance"].min()], "far": [some["distance"].max()], "ids": [some["id"].to_numpy().tobytes()], "vecs": [b"".join(some["vec"])]})

    keyed = rows.mapInPandas(placed, "cell int, distance double, id long, vec binary")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = keyed.repartitionByRange(tasks, "cell", "distance", "id").sortWithinPartitions("cell", "distance")
    index = written(spread.mapInPandas(blocks, "cell int, near double, far double, ids binary, vecs binary"), "vector_index")
    # One row per cell: at most PIVOTS * ANNULI, however many vectors there are.
    cells = index.groupBy("cell").agg(F.min("near").alias("near"), F.max("far").alias("far")).toPandas().sort_values("cell")
    cell_ids, near, far = cells["cell"].to_numpy(), cells["near"].to_numpy(), cells["far"].to_numpy()
    queries = rows.where(is_query)

    def gaps(batch: pd.DataFrame) -> np.ndarray:
        """Least possible distance of each query to a vector of each cell."""
        away = pivot_distances(batch, False)[:, cell_ids // ANNULI]
        return np.maximum(np.maximum(away - far, near - away), 0)

    def to_visit(first: bool):
        def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                gap = gaps(batch)
                if first:
                    chosen = gap <= np.partition(gap, min(3, gap.shape[1] - 1), axis=1)[:, [min(3, gap.shape[1] - 1)]]
                else:
                    best = (batch["norm2"].to_numpy()[:, None] + largest - gap**2) / 2
                    chosen = best * (1 + 1e-9) + 1 >= batch["least"].fillna(-np.inf).to_numpy()[:, None]
                for c in range(len(cell_ids)):
                    own = batch[chosen[:, c]]
                    if len(own):
                        yield pd.DataFrame({"cell": [int(cell_ids[c])], "queries": [own["id"].to_numpy().tobytes()], "query_vecs": [b"".join(own["vec"])]})

        return visits

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The k best of every query within one block."""
        for batch in batches:
            for r in batch.itertuples():
                query, ids = np.frombuffer(r.queries, np.int64), np.frombuffer(r.ids, np.int64)
                left = np.frombuffer(r.query_vecs, np.int64).reshape(len(query), -1)
                score = inner_products(left, np.frombuffer(r.vecs, np.int64).reshape(len(ids), -1))
                order = np.argsort(ids, kind="stable")
                ids, score = ids[order], score[:, order]
                found = []
                for q, row in zip(query, score, strict=True):
                    others = np.flatnonzero(ids != q)
                    best = others[np.argsort(-row[others], kind="stable")[:k]] if len(others) <= 4 * k else top(row, others, k)
                    found.append(pd.DataFrame({"query_id": q, "id": ids[best], "score": row[best]}))
                yield pd.concat(found)

    def search(visits: DataFrame) -> DataFrame:
        met = index.select("cell", "ids", "vecs").join(visits, "cell")
        return best_of(met.select("queries", "query_vecs", "ids", "vecs").mapInPandas(scored, "query_id long, id long, score long"), k)

    visit_columns = "cell int, queries binary, query_vecs binary"
    start = search(queries.mapInPandas(to_visit(True), visit_columns))
    least = start.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    rest = queries.join(least, "id", "left").mapInPandas(to_visit(False), visit_columns)
    return search(rest).select("query_id", "rank", F.col("id").alias(id_column), "score")


def top(row: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest values, ties to the first, without sorting the whole row."""
    values = row[others]
    least = np.partition(values, len(values) - k)[len(values) - k]
    above, equal = others[values > least], others[values == least]
    above = above[np.argsort(-row[above], kind="stable")]
    return np.concatenate([above, equal[: k - len(above)]])


def best_of(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_inner_products(read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)
