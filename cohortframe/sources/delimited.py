"""Delimited text files read with a declared schema and an explicit delimiter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str,
    header: bool = True,
    null_value: str = "NA",
) -> DataFrame:
    """Read delimited text; columns are bound by position to ``schema``.

    Empty fields and ``null_value`` are null. The delimiter is a parameter,
    never guessed, so every file of a folder is read the same way.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("nullValue", null_value)
        .option("mode", "FAILFAST")
        .csv(path)
    )


SCHOOL_LIST_SCHEMA = T.StructType(
    [
        T.StructField("building_irn", T.StringType()),
        T.StructField("school", T.StringType()),
        T.StructField("school_type", T.StringType()),
        T.StructField("grade_span", T.StringType()),
    ]
)


def school_type_lookup(school_list: DataFrame) -> DataFrame:
    """Distinct (school, school_type) pairs; a school with two types keeps both."""
    return school_list.select("school", "school_type").distinct()
