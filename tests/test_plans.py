"""Physical-plan checks: the jobs keep to shapes that hold at large scale."""

import re

import pytest

from cohortframe.operators import reports as rep
from cohortframe.operators import spatial as sp
from cohortframe.plans import study
from cohortframe.plans.study import Study

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lazy_jobs(spark, data_dir):
    s = Study(spark, data_dir)
    return {
        "emergency_cohort": s.ed,
        "inpatient_cohort": s.inpatient,
        "merged_encounters": s.merged,
        "grade_report": rep.grade_report(s.merged, s.enrollment),
        "geocode_cascade": s.located,
        "assign_area": sp.assign_area(s.located, s.t.municipalities, s.t.neighborhoods, study.KEY),
        "encounter_areas": s.encounter_areas(),
        "population_frame": s.frame(),
        "stratum_report": rep.stratum_report(s.frame()),
        "visits_by_site_month": study.visits_by_site_month(spark, data_dir),
        "feed_quality_by_load_day": study.feed_quality_by_load_day(spark, data_dir),
        "district_slot_totals": study.district_slot_totals(spark, data_dir),
    }


@pytest.fixture(scope="module")
def plans(spark, sf001):
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        return {name: _plan(df) for name, df in _lazy_jobs(spark, sf001).items()}
    finally:
        spark.conf.set(key, old)


def test_no_cross_joins_and_no_python_evaluation(plans):
    for name, plan in plans.items():
        for bad in FORBIDDEN:
            assert bad not in plan, f"{name} plans {bad}"


# A window without partition columns starts its spec with an ordering or a frame.
UNPARTITIONED = re.compile(r"windowspecdefinition\((specifiedwindowframe|[^,()]*? (ASC|DESC) )")


def test_no_window_over_a_hot_key_or_whole_table(plans, spark, sf001):
    for name, plan in plans.items():
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert not any(UNPARTITIONED.search(w) for w in windows), name
        if name in ("merged_encounters", "grade_report"):
            assert not windows, name
    # the detector does fire on a whole-table window (the top-k rank after its limit)
    top = _plan(rep.top_by_rate(rep.stratum_report(Study(spark, sf001).frame())))
    assert any(UNPARTITIONED.search(line) for line in top.splitlines())


def test_feed_filters_reach_the_scan(plans):
    ed = plans["emergency_cohort"]
    assert "StringStartsWith(dx_code,F)" in ed and "GreaterThanOrEqual(arrived_at" in ed
    assert "Not(StringContains(room,URG))" in ed


def test_spatial_join_is_an_equi_join_on_cells(plans):
    area = plans["assign_area"]
    assert "_cx" in area and ("BroadcastHashJoin" in area or "SortMergeJoin" in area)


def _nodes(df) -> str:
    """The optimized plan, one operator a line."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_border_cells_meet_a_polygon(spark, sf001):
    """The cell index has no geometry, and most located addresses need no exact test."""
    s = Study(spark, sf001)
    polygons = sp.area_polygons(s.t.municipalities, s.t.neighborhoods, s.p)
    cells = sp.polygon_cells(sp.polygon_parts(polygons), s.p.grid_cell)
    assert set(cells.columns) == {"layer", "label", "_part", "_cx", "_cy", "_inside"}
    assert cells.where("_inside").count() > 0


def test_located_keys_do_not_reach_the_third_tier(spark, sf001):
    plan = _nodes(Study(spark, sf001).located)
    last = plan[plan.index("repaired_street", plan.index("Union")) :]
    assert "Join LeftOuter" in last and "isnull(coalesce(_first" in last


def test_patients_are_seated_with_their_encounters(spark, sf001):
    """No join key is null for empty slots: encounters are joined to patients, not to slots."""
    joins = [line for line in _nodes(Study(spark, sf001).frame()).splitlines() if "Join LeftOuter" in line]
    assert any("student_id" in line for line in joins)
    assert not any("person_id" in line and "school" in line for line in joins)


def test_merging_keeps_only_what_it_needs(spark, sf001):
    s = Study(spark, sf001)
    plan = s.merged_wide._jdf.queryExecution().analyzed().toString()
    assert "dx_name" not in plan and "disposition" not in plan
