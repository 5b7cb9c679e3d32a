"""Spatial operators against a brute-force Python version and hand-made shapes."""

import os

from pyspark.sql import functions as F

from cohortframe.config import DEFAULT, Projection
from cohortframe.functions.geometry import LambertConic
from cohortframe.operators import spatial as sp
from cohortframe.plans import study
from cohortframe.sources.tables import LONLAT_PARTS, read_table


def _on_segment(px, py, a, b):
    cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
    return (
        cross == 0
        and min(a[0], b[0]) <= px <= max(a[0], b[0])
        and min(a[1], b[1]) <= py <= max(a[1], b[1])
    )


def _inside_ring(px, py, ring):
    inside = False
    for a, b in zip(ring, ring[1:]):
        if (a[1] > py) != (b[1] > py):
            x = a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
            if px < x:
                inside = not inside
    return inside


def _in_part(px, py, part):
    if any(_on_segment(px, py, a, b) for ring in part for a, b in zip(ring, ring[1:])):
        return True
    return _inside_ring(px, py, part[0]) and not any(_inside_ring(px, py, h) for h in part[1:])


def _rings(parts):
    return [[[(v[0], v[1]) for v in ring] for ring in part] for part in parts]


def _title(s):
    return "-".join(" ".join(w[:1].upper() + w[1:] for w in p.split(" ")) for p in s.lower().split("-"))


def _muni_name(n):
    for r in DEFAULT.municipality_removals:
        i = n.find(r)
        if i >= 0:
            n = n[:i] + n[i + len(r):]
    return _title(n)


def test_square_with_hole(spark):
    square = [[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]]
    hole = [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]
    poly = spark.createDataFrame([("A", [[square[0], hole]])], f"label string, parts {LONLAT_PARTS.simpleString()}")
    pts = spark.createDataFrame(
        [("in", 1.0, 1.0), ("hole", 5.0, 5.0), ("out", 11.0, 1.0), ("edge", 0.0, 5.0), ("hole_edge", 4.0, 5.0)],
        "id string, lon double, lat double",
    )
    hits = sp.points_in_polygons(pts, poly, "label", 1.0)
    assert sorted(r.id for r in hits.collect()) == ["edge", "hole_edge", "in"]


def test_shared_edge_of_one_label_gives_one_row(spark):
    left = [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]
    right = [[(1.0, 0.0), (2.0, 0.0), (2.0, 1.0), (1.0, 1.0), (1.0, 0.0)]]
    poly = spark.createDataFrame([("A", [left, right])], f"label string, parts {LONLAT_PARTS.simpleString()}")
    pts = spark.createDataFrame([("p", 1.0, 0.5)], "id string, lon double, lat double")
    assert sp.points_in_polygons(pts, poly, "label", 0.25).count() == 1


def test_lambert_inverse_matches_worked_example(spark):
    # Snyder (1987), Lambert conformal conic worked example on the Clarke 1866 ellipsoid.
    p = Projection(6378206.4, 294.97869821, 33.0, 45.0, 23.0, -96.0)
    proj = LambertConic(p)
    lon, lat = proj.inverse_python(1894410.9, 1564649.5)
    assert abs(lat - 35.0) < 1e-4 and abs(lon + 75.0) < 1e-4
    row = spark.range(1).select(proj.inverse(F.lit(1894410.9), F.lit(1564649.5)).alias("p")).first().p
    assert abs(row.lat - lat) < 1e-9 and abs(row.lon - lon) < 1e-9


def test_reprojected_vertices_match_python_inverse(spark, sf001):
    proj = LambertConic(DEFAULT.neighborhood_projection)
    raw = {r.area_id: r.parts for r in read_table(spark, sf001, "neighborhoods").collect()}
    out = study.reproject_neighborhoods(spark, sf001).collect()
    assert len(out) == len(raw)
    for r in out:
        for part, rpart in zip(r.parts, raw[r.area_id]):
            for ring, rring in zip(part, rpart):
                for v, rv in zip(ring, rring):
                    lon, lat = proj.inverse_python(rv.x, rv.y)
                    assert abs(v.lon - lon) < 1e-9 and abs(v.lat - lat) < 1e-9


def test_dissolve_gathers_parts_per_name(spark, sf001):
    raw = read_table(spark, sf001, "neighborhoods").collect()
    names = dict(DEFAULT.neighborhood_names)
    expected = {}
    for r in raw:
        n = names.get(r.neighborhood, r.neighborhood)
        expected[n] = expected.get(n, 0) + len(r.parts)
    got = {r.neighborhood: len(r.parts) for r in study.dissolve_neighborhoods(spark, sf001).collect()}
    assert got == expected


def _expected_areas(spark, data_dir):
    located = [r for r in study.geocode_cascade(spark, data_dir).collect() if r.tier is not None]
    munis = []
    for r in read_table(spark, data_dir, "municipalities").collect():
        if (r.state, r.county, r.year) == ("NE", "Larkin", 2021):
            munis.append((_muni_name(r.namelsad), _rings(r.parts)))
    names = dict(DEFAULT.neighborhood_names)
    nbhd = [
        (names.get(r.neighborhood, r.neighborhood), _rings(r.parts))
        for r in study.reproject_neighborhoods(spark, data_dir).collect()
    ]
    muni_of, area_of = {}, {}
    for p in located:
        key = (p.street, p.city, p.state, p.postal)
        inside = sorted({n for n, parts in munis if any(_in_part(p.lon, p.lat, part) for part in parts)})
        if inside:
            muni_of[key] = inside
        if not inside:
            area_of[key] = "Out of district"
        elif inside[0] != "Riverton":
            area_of[key] = inside[0]
        else:
            hoods = sorted({n for n, parts in nbhd if any(_in_part(p.lon, p.lat, part) for part in parts)})
            if hoods:
                area_of[key] = hoods[0]
    return muni_of, area_of


def test_municipality_and_area_match_brute_force(spark, sf001):
    muni_of, area_of = _expected_areas(spark, sf001)
    got_muni = {}
    for r in study.municipality_of_point(spark, sf001).collect():
        got_muni.setdefault((r.street, r.city, r.state, r.postal), []).append(r.municipality)
    assert {k: sorted(v) for k, v in got_muni.items()} == muni_of
    got_area = [((r.street, r.city, r.state, r.postal), r.area) for r in study.assign_area(spark, sf001).collect()]
    assert len(got_area) == len(dict(got_area))
    assert dict(got_area) == area_of
    assert {"Out of district"} < set(area_of.values())


def test_encounter_areas_cover_every_merged_row(spark, sf001):
    merged = study.merged_encounters(spark, sf001).count()
    areas = study.encounter_areas(spark, sf001)
    assert areas.count() == merged
    assert areas.where(F.col("area").isNull()).count() == 0


def test_ingest_boundaries_quarantine_written(spark, sf001):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(os.path.join(root, "cohortframe", "boundary_quarantine"))) if os.path.exists(
        os.path.join(root, "cohortframe", "boundary_quarantine")
    ) else set()
    rows = study.ingest_boundaries(spark, sf001).collect()
    assert rows and all(r.valid for r in rows)
    after = set(os.listdir(os.path.join(root, "cohortframe", "boundary_quarantine")))
    assert len(after - before) == 1
