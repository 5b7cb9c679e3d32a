"""Boundary layers from GeoJSON into the library's polygon columns.

Polygons and multipolygons become ``array<array<array<struct<lon, lat>>>>``
(parts, rings, vertices), the layout the spatial operators take. A
FeatureCollection file is read with the JSON source (one file per task);
newline-delimited features (GeoJSON text sequences) split across tasks.
The geometry is parsed with native JSON functions, not in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RINGS = "array<array<array<double>>>"
POLYGONS = "array<array<array<array<double>>>>"


def _feature_schema(properties: Sequence[str]) -> T.StructType:
    props = T.StructType([T.StructField(p, T.StringType()) for p in properties])
    geometry = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])
    return T.StructType([T.StructField("properties", props), T.StructField("geometry", geometry)])


def read_geojson(spark: SparkSession, path: str, properties: Sequence[str], sequence: bool = False) -> DataFrame:
    """One row per Polygon / MultiPolygon feature: the named properties (as text) and ``parts``.

    With ``sequence`` the input holds one feature per line; otherwise each
    file is a FeatureCollection. Other geometry types give null parts.
    """
    feature = _feature_schema(properties)
    if sequence:
        rows = spark.read.schema(feature).json(path).select(F.struct("properties", "geometry").alias("f"))
    else:
        collection = T.StructType([T.StructField("features", T.ArrayType(feature))])
        rows = spark.read.schema(collection).option("multiLine", True).json(path).select(
            F.explode("features").alias("f")
        )
    kind = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    nested = (
        F.when(kind == "Polygon", F.array(F.from_json(coords, RINGS)))
        .when(kind == "MultiPolygon", F.from_json(coords, POLYGONS))
    )
    parts = F.transform(
        nested,
        lambda part: F.transform(
            part,
            lambda ring: F.transform(
                ring, lambda v: F.struct(F.get(v, 0).alias("lon"), F.get(v, 1).alias("lat"))
            ),
        ),
    )
    return rows.select(*[F.col(f"f.properties.{p}").alias(p) for p in properties], parts.alias("parts"))
