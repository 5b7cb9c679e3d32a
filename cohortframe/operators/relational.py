"""Generic relational operators used by the study's jobs.

They are written to stay correct and balanced when one key holds a large
share of the rows: group-wise maxima are aggregated (partial aggregation
on the map side) and joined back rather than computed with a window over
the hot group, numbering within a group is spread over range partitions,
and row expansion is done in bounded chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key names with null-equal keys; the keys appear once.

    For right and full joins the key columns are coalesced from both sides.
    """
    keys = list(keys)
    lt = left.alias("_l")
    rt = right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = lt.join(rt, cond, how)
    if how in ("left_anti", "anti", "left_semi", "semi", "leftanti", "leftsemi"):
        return joined
    if how in ("right", "right_outer", "rightouter"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    elif how in ("full", "full_outer", "outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)


def keep_group_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    spread_cols: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Keep the rows whose ``order_col`` equals the maximum of their group (ties stay).

    Columns in ``spread_cols`` are replaced by their group maximum. The
    maxima are computed with a grouped aggregation (combined on the map side,
    so a hot key costs one row per partition) and joined back on the keys.
    """
    keys = list(keys)
    aggs = [F.max(order_col).alias("_max_order")] + [
        F.max(c).alias(f"_max_{c}") for c in spread_cols
    ]
    best = df.groupBy(*keys).agg(*aggs)
    if null_safe:
        joined = join_null_safe(df, best, keys, "inner")
    else:
        joined = df.join(best, keys, "inner")
    out = joined.where(F.col(order_col) == F.col("_max_order"))
    for c in spread_cols:
        out = out.withColumn(c, F.col(f"_max_{c}"))
    return out.select(*df.columns)


def number_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    out_col: str,
    partitions: int,
) -> DataFrame:
    """1..k within each group in ascending ``order_col`` (a distributed row number).

    ``order_col`` must be unique within a group. Rows are range-partitioned on
    (groups, order_col) and sorted within each partition, so one large group is
    spread over many tasks instead of being sorted by one. Each row gets its
    position in its partition; a small table with, per (partition, group), the
    first position and the number of rows in earlier partitions turns positions
    into numbers. The positioned rows are checkpointed to the shared checkpoint
    folder, so positions and counts come from the same materialized data even
    if a task is re-run.
    """
    from cohortframe.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    groups = list(groups)
    positioned = (
        df.repartitionByRange(partitions, *groups, order_col)
        .sortWithinPartitions(*groups, order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = positioned.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*groups)
                .orderBy("_part")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    out = join_null_safe(positioned, offsets, ["_part", *groups], "inner")
    number = F.col("_pos") - F.col("_first") + F.col("_offset") + 1
    return out.withColumn(out_col, number.cast("bigint")).drop("_part", "_pos", "_first", "_offset")


def expand_counts(
    df: DataFrame, count_col: str, index_col: str, chunk: int, partitions: int | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies 1..n in ``index_col``.

    A count of 0 removes the row; a null or negative count fails the job. The
    expansion happens in two levels (chunks of at most ``chunk`` copies,
    redistributed, then copies within a chunk) so no single array or task
    grows with the largest count.
    """
    n = F.col(count_col)
    checked = df.withColumn(
        count_col,
        F.when(
            n.isNull() | (n < 0),
            F.raise_error(
                F.concat(F.lit("invalid count: "), F.coalesce(n.cast("string"), F.lit("null")))
            ),
        )
        .otherwise(n)
        .cast("bigint"),
    )
    chunks = checked.where(F.col(count_col) > 0).withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(count_col) - 1) / chunk).cast("bigint"))),
    )
    if partitions:
        chunks = chunks.repartition(partitions)
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col(count_col), (F.col("_chunk") + 1) * chunk)
    out = chunks.withColumn(index_col, F.explode(F.sequence(lo, hi)))
    return out.drop("_chunk", count_col)
