"""Declared schemas of the study's input tables and a reader for them.

Reading with a declared schema (instead of inferring one) pins column types,
keeps only the declared columns in the scan, and fails fast on a schema drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DATE, B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LONLAT = T.StructType([T.StructField("lon", D), T.StructField("lat", D)])
XY = T.StructType([T.StructField("x", D), T.StructField("y", D)])
LONLAT_PARTS = T.ArrayType(T.ArrayType(T.ArrayType(LONLAT)))
XY_PARTS = T.ArrayType(T.ArrayType(T.ArrayType(XY)))

COUNT_COLUMNS = (
    ["grade_k"] + [f"grade_{g}" for g in range(1, 13)]
    + ["grade_other", "female", "male", "black", "latino", "multi"]
)
GRADE_COLUMNS = COUNT_COLUMNS[:13]

SCHEMAS: dict[str, T.StructType] = {
    "visits": _schema(
        ("encounter_id", L), ("record_no", S), ("arrived_at", TS), ("discharged_at", TS),
        ("disposition", S), ("site", S), ("room", S), ("dx_code", S), ("dx_name", S),
        ("loaded_at", TS),
    ),
    "stays": _schema(
        ("encounter_id", L), ("person_id", S), ("birth_date", TS), ("admitted_at", TS),
        ("discharged_at", TS), ("unit", S), ("dx_code", S), ("dx_name", S), ("loaded_at", TS),
    ),
    "persons": _schema(
        ("person_id", S), ("record_no", S), ("gender", S), ("birth_date", DATE),
        ("street", S), ("street_2", S), ("city", S), ("state", S), ("postal", S),
    ),
    "demographics": _schema(("person_id", S), ("ethnicity", S), ("race", S)),
    "membership": _schema(("person_id", S), ("school", S), ("student_ref", S)),
    "headcounts": _schema(
        ("building_irn", S), ("district_irn", S), ("district", S), ("school", S),
        *[(c, S) for c in COUNT_COLUMNS],
    ),
    "school_types": _schema(
        ("building_irn", S), ("school", S), ("school_type", S), ("grade_span", S)
    ),
    "address_points": _schema(
        ("source", S), ("street", S), ("city", S), ("state", S), ("postal", S),
        ("lon", D), ("lat", D),
    ),
    "dx_categories": _schema(("dx_code", S), ("dx_name", S), ("category", S)),
    "unit_rules": _schema(
        ("unit", S), ("from_ts", TS), ("to_ts", TS), ("from_inclusive", B), ("to_inclusive", B)
    ),
    "municipalities": _schema(
        ("geoid", S), ("namelsad", S), ("state", S), ("county", S), ("year", I),
        ("parts", LONLAT_PARTS),
    ),
    "neighborhoods": _schema(("area_id", I), ("neighborhood", S), ("parts", XY_PARTS)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, d).visits``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
