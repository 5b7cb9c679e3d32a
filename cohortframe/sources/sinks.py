"""Writers for result tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a parquet table; by default the path must not exist yet, so nothing is replaced."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_table_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a parquet table and continue from the written copy.

    Later steps then read the table instead of recomputing its lineage, and a
    lost executor cannot take intermediate results with it.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report_csv(df: DataFrame, path: str, order_by: list[str] | None = None, null_value: str = "NA") -> None:
    """Write a small report as one CSV file with a header, nulls written as ``NA``.

    The single output file means one writing task; use it for reports whose
    size does not grow with the data (a row per grade, per stratum).
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", null_value)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NA") -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("nullValue", null_value).csv(path)
