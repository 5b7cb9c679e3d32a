"""Helpers shared by the text operators: input columns, written tables, folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.session import run_folder

#: With this setting Spark frees the shuffle files of a query when it ends, not when the driver happens to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def keyed_text(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the id (as ``id``) and the text (as ``text``), so that other columns cannot clash."""
    return df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table in the shared checkpoint folder, read back.

    Cuts the lineage like a checkpoint; unlike a checkpoint, the table has
    file sizes, from which Spark picks the side of a join to broadcast. What
    was shuffled for it is freed at once, so a job of many such tables needs
    disk for the largest of its shuffles, not for all of them.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``), read once on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
