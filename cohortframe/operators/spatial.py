"""Point-in-polygon area assignment on Spark.

The spatial join is an equi-join on grid cells. An index lists the cells that
each polygon part's bounding box covers, without the geometry, and marks those
that lie wholly inside the part: points there are in it. Only points in the
other cells meet the part's geometry, for an exact test by ray casting, so the
join never forms all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.config import DEFAULT, StudyParams
from cohortframe.functions.geometry import (
    LambertConic,
    hole_count,
    part_bbox,
    part_contains,
    part_covers,
    polygon_is_valid,
)
from cohortframe.functions.text import apply_edits, exact_map, title_case


def cell_of(value, cell: float):
    return F.floor(value / F.lit(cell)).cast("bigint")


def polygon_parts(polygons: DataFrame) -> DataFrame:
    """One row for each different part of ``polygons``, with ``part`` and its key ``_part``; ``parts`` goes."""
    parts = polygons.withColumn("part", F.explode("parts")).drop("parts")
    return parts.withColumn("_part", F.xxhash64("part"))


def polygon_cells(parts: DataFrame, cell: float) -> DataFrame:
    """The grid cells that each part's bounding box covers, with ``_inside`` if the part covers the whole cell."""
    boxes = parts.withColumn("_bb", part_bbox(F.col("part")))
    cx = F.sequence(cell_of(F.col("_bb.min_lon"), cell), cell_of(F.col("_bb.max_lon"), cell))
    cy = F.sequence(cell_of(F.col("_bb.min_lat"), cell), cell_of(F.col("_bb.max_lat"), cell))
    cells = boxes.withColumn("_cx", F.explode(cx)).withColumn("_cy", F.explode(cy))
    inside = part_covers(F.col("part"), F.col("_cx") * cell, F.col("_cy") * cell, cell)
    return cells.withColumn("_inside", inside).drop("_bb", "part")


def with_polygons(points: DataFrame, polygons: DataFrame, cell: float, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Each point with the columns of every polygon that may contain it, and ``_hit`` if it does.

    ``polygons`` has ``parts`` and any other columns. A point near no polygon
    comes once, with nulls; one in several parts of a polygon comes several times.
    """
    parts = polygon_parts(polygons)
    cells = polygon_cells(parts, cell)
    placed = points.withColumn("_cx", cell_of(F.col(lon), cell)).withColumn("_cy", cell_of(F.col(lat), cell))
    pairs = placed.join(cells, ["_cx", "_cy"], "left")
    shapes = parts.select(F.col("_part").alias("_shape"), "part").dropDuplicates(["_shape"])
    near = pairs.join(shapes, (F.col("_part") == F.col("_shape")) & ~F.col("_inside"), "left")
    hit = F.when(F.col("_part").isNull(), False).when(F.col("_inside"), True).otherwise(part_contains(F.col("part"), F.col(lon), F.col(lat)))
    return near.withColumn("_hit", hit).drop("_cx", "_cy", "_part", "_inside", "_shape", "part")


def points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    label: str,
    cell: float,
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """Inner spatial join: each point with every label whose polygon contains it.

    Containment is planar, boundary included; a point inside a hole is out.
    A label appears once per point even when several of its parts contain it.
    """
    return with_polygons(points, polygons.select(label, "parts"), cell, lon, lat).where("_hit").drop("_hit").distinct()


def municipal_name(namelsad, params: StudyParams = DEFAULT):
    """Reporting name: first-match suffix/prefix removals, then title case."""
    return title_case(apply_edits(namelsad, [(r, "") for r in params.municipality_removals]))


def select_boundaries(municipalities: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Municipal boundaries of the study county and year, with reporting names and checks."""
    rows = municipalities.where(
        (F.col("state") == params.boundary_state)
        & (F.col("county") == params.boundary_county)
        & (F.col("year") == params.boundary_year)
    )
    return rows.select(
        "geoid",
        municipal_name(F.col("namelsad"), params).alias("municipality"),
        F.size("parts").cast("int").alias("n_parts"),
        hole_count(F.col("parts")).cast("int").alias("n_holes"),
        polygon_is_valid(F.col("parts")).alias("valid"),
        "parts",
    )


def reproject_neighborhoods(neighborhoods: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Neighbourhood vertices from projected metres to lon/lat degrees."""
    proj = LambertConic(params.neighborhood_projection)
    return neighborhoods.select("area_id", "neighborhood", proj.inverse_parts(F.col("parts")).alias("parts"))


def renamed_neighborhoods(neighborhoods: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Reprojected neighbourhood rows under their reporting names (one row per source row)."""
    rp = reproject_neighborhoods(neighborhoods, params)
    return rp.select(exact_map(F.col("neighborhood"), params.neighborhood_names).alias("neighborhood"), "parts")


def dissolve_neighborhoods(neighborhoods: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """One multipolygon per reporting name: all parts of its rows.

    The group size is bounded by the boundary layer (a fixed, small table);
    point membership does not need this step, as any part containing a point
    places it in the area (see :func:`assign_area`).
    """
    rn = renamed_neighborhoods(neighborhoods, params)
    return rn.groupBy("neighborhood").agg(F.flatten(F.collect_list("parts")).alias("parts"))


def municipality_of_point(
    points: DataFrame, municipalities: DataFrame, keys: Sequence[str], params: StudyParams = DEFAULT
) -> DataFrame:
    """Each located point with the municipality containing it (points in none are absent)."""
    munis = select_boundaries(municipalities, params).select("municipality", "parts")
    pts = points.select(*keys, "lon", "lat")
    hits = points_in_polygons(pts, munis, "municipality", params.grid_cell)
    return hits.select(*keys, "municipality")


def area_polygons(municipalities: DataFrame, neighborhoods: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Polygons of both boundary layers, tagged with their layer and label."""
    munis = select_boundaries(municipalities, params).select(F.lit("municipality").alias("layer"), F.col("municipality").alias("label"), "parts")
    nbhd = renamed_neighborhoods(neighborhoods, params).select(F.lit("neighborhood").alias("layer"), F.col("neighborhood").alias("label"), "parts")
    return munis.unionByName(nbhd)


def area_of_keys(
    located: DataFrame,
    municipalities: DataFrame,
    neighborhoods: DataFrame,
    keys: Sequence[str],
    params: StudyParams = DEFAULT,
) -> DataFrame:
    """Area of every geocoded key in one pass over the keys.

    Located keys: outside every municipality 'Out of district'; in a
    municipality other than the core city its name; in the core city the
    containing neighbourhood, and no row when none contains it. Keys that no
    tier located get the keyword fallback label (when their street is known).

    The keys are joined once to the grid cells of both layers, and the hits are
    folded per key, so the keys are read once whatever the outcome.
    """
    keys = list(keys)
    pairs = with_polygons(located, area_polygons(municipalities, neighborhoods, params), params.grid_cell)

    def within(layer: str) -> Column:
        return F.max(F.when(F.col("_hit") & (F.col("layer") == layer), F.col("label")))

    folded = pairs.groupBy(*keys, "tier").agg(within("municipality").alias("_muni"), within("neighborhood").alias("_nbhd"))
    from cohortframe.operators.address import fallback_label

    area = (
        F.when(
            F.col("tier").isNull(),
            F.when(F.col("street").isNotNull(), fallback_label(F.col("street"), F.col("city"), params)),
        )
        .when(F.col("_muni").isNull(), F.lit(params.outside_label))
        .when(F.col("_muni") != F.lit(params.core_city), F.col("_muni"))
        .otherwise(F.col("_nbhd"))
    )
    return folded.select(*keys, area.alias("area")).where(F.col("area").isNotNull())


def assign_area(
    points: DataFrame,
    municipalities: DataFrame,
    neighborhoods: DataFrame,
    keys: Sequence[str],
    params: StudyParams = DEFAULT,
) -> DataFrame:
    """Area of each located point: outside every municipality 'Out of district';
    in a municipality other than the core city its name; in the core city the
    neighbourhood containing it, and no row when none does.
    """
    return area_of_keys(points.where(F.col("tier").isNotNull()), municipalities, neighborhoods, keys, params)
