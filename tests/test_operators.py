"""Edge cases of the operators on small rows built here (names and values are made up)."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortframe.functions.text import fold_replacements, remove_first, title_case
from cohortframe.operators import address as addr
from cohortframe.operators import cohort as co
from cohortframe.operators import population as pop
from cohortframe.operators import reports as rep
from cohortframe.operators.relational import expand_counts, join_null_safe, number_within_groups
from cohortframe.sources.tables import COUNT_COLUMNS, SCHEMAS


def test_remove_first_is_literal_and_first_only(spark):
    row = spark.range(1).select(remove_first(F.lit("A. B. Smith"), ".").alias("s")).first()
    assert row.s == "A B. Smith"


def test_title_case_splits_on_space_and_hyphen(spark):
    vals = ["tamsin hill-ferncliff", "  DOUBLE  space ", "o'neil st", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]
    assert got == ["Tamsin Hill-Ferncliff", "  Double  Space ", "O'neil St", None]


def test_normalize_address_examples_and_case_law(spark):
    streets = ["12 OAK ST APT 4", "12 OAK ST APT.4", "#4 12 OAK ST", "12 oak st unit 7", None]
    rows = [(f"P{i}", None, None, None, s, None, "riverton ", "NE", "68519-1234") for i, s in enumerate(streets)]
    persons = spark.createDataFrame(rows, SCHEMAS["persons"])
    got = {r.person_id: r for r in addr.normalize_address(persons).collect()}
    assert [got[f"P{i}"].street for i in range(5)] == ["12 Oak St", "12 Oak St Apt.4", "", "12 Oak St", None]
    assert got["P0"].city == "Riverton" and got["P0"].postal == "68519"
    lower = spark.createDataFrame([(r[0], *r[1:4], (r[4] or "").lower() or None, *r[5:]) for r in rows], SCHEMAS["persons"])
    assert sorted(addr.normalize_address(lower).collect()) == sorted(addr.normalize_address(persons).collect())


def test_repairs_are_cumulative_and_first_only(spark):
    rules = [("Quary", "Quarry"), ("Quarry Quary", "X")]
    row = spark.range(1).select(fold_replacements(F.lit("Quary Quary"), rules).alias("s")).first()
    assert row.s == "X"
    row = spark.range(1).select(fold_replacements(F.lit("Quary Quary Rd"), rules[:1]).alias("s")).first()
    assert row.s == "Quarry Quary Rd"


def _headcount(spark, **cells):
    base = {c: None for c in SCHEMAS["headcounts"].fieldNames()}
    base.update(building_irn="1", district_irn="9", district="Riverton City Schools", school="Test School")
    base.update(cells)
    return spark.createDataFrame([tuple(base.values())], SCHEMAS["headcounts"])


def _strata(df):
    return {(r.race, r.gender): r.students for r in pop.school_strata(df).collect()}


def test_allocation_imputes_hispanic_and_rounds_up(spark):
    got = _strata(_headcount(spark, male="60", female="40", black="25", latino="< 10"))
    assert got == {
        ("Black", "Male"): 15, ("Black", "Female"): 10, ("Other", "Male"): 45,
        ("Other", "Female"): 30, ("Hispanic", "Male"): 1, ("Hispanic", "Female"): 1,
    }


def test_allocation_keeps_floating_point_order(spark):
    got = _strata(_headcount(spark, male="28", female="72", black="25", latino="10"))
    assert got == {
        ("Black", "Male"): 8, ("Black", "Female"): 18, ("Other", "Male"): 19,
        ("Other", "Female"): 47, ("Hispanic", "Male"): 3, ("Hispanic", "Female"): 8,
    }


def test_unsuppress_nulls_token_and_junk(spark):
    df = _headcount(spark, female="1,02", male="NC", black="--", latino="< 10", multi="7", grade_other="3.5")
    r = pop.unsuppress_counts(df).first()
    assert (r.female, r.male, r.black, r.hispanic, r.multi, r.grade_other) == (None, None, None, 1.0, 7.0, 3.5)
    assert r.total is None and r.other is None


def test_expand_counts(spark):
    df = spark.createDataFrame([("a", 2), ("b", 0)], "k string, n long")
    got = sorted((r.k, r.i) for r in expand_counts(df, "n", "i", chunk=1).collect())
    assert got == [("a", 1), ("a", 2)]
    big = spark.createDataFrame([("c", 10)], "k string, n long")
    assert sorted(r.i for r in expand_counts(big, "n", "i", chunk=3, partitions=4).collect()) == list(range(1, 11))
    for bad in (None, -1):
        with pytest.raises(Exception):
            expand_counts(spark.createDataFrame([("d", bad)], "k string, n long"), "n", "i", chunk=5).collect()


def test_grade_enrollment_counts_blank_and_suppressed_as_zero(spark):
    df = _headcount(spark, grade_k="10", grade_1="< 10", grade_2="NC").unionByName(
        _headcount(spark, building_irn="2", grade_k="5", grade_12="7")
    )
    got = {r.grade: r.students for r in pop.grade_enrollment(df, district="Riverton City Schools").collect()}
    assert len(got) == 13 and got["K"] == 15 and got["1"] == 0 and got["2"] == 0 and got["12"] == 7
    none = {r.grade: r.students for r in pop.grade_enrollment(df, district="Nowhere").collect()}
    assert len(none) == 13 and set(none.values()) == {0}


def _date(s):
    return dt.date.fromisoformat(s) if s else None


@pytest.mark.parametrize(
    "birth,seen,year,age,grade",
    [
        ("2013-09-01", "2019-09-01", 2019, 5, "K"),
        ("2014-09-01", "2020-09-01", 2020, 6, "1"),
        ("2010-03-01", "2020-08-31", 2019, 9, "4"),
        ("2010-03-01", "2020-09-01", 2020, 10, "5"),
        ("2010-03-01", "2025-01-15", 2023, 13, "8"),
        (None, "2016-01-01", 2018, None, None),
    ],
)
def test_school_year_age_grade(spark, birth, seen, year, age, grade):
    df = spark.createDataFrame([(_date(birth), _date(seen))], "birth_date date, contact_date date")
    r = rep.with_school_grade(df).first()
    assert (r.school_year, r.age, r.grade) == (year, age, grade)


COHORT_ROW = (
    "encounter_id long, person_id string, gender string, ethnicity string, race string, birth_date date, "
    "contact_date date, category string, admission int, ed int, school string"
)


def _cohort_row(eid, pid, adm, ed, **kw):
    base = dict(encounter_id=eid, person_id=pid, gender="Female", ethnicity=None, race=None,
                birth_date=dt.date(2010, 1, 1), contact_date=dt.date(2021, 1, 1), category=None,
                admission=adm, ed=ed, school="S")
    base.update(kw)
    return tuple(base.values())


def _cohort(spark, rows):
    return spark.createDataFrame(rows, COHORT_ROW)


def test_merge_keeps_inpatient_row_with_both_flags_and_ties(spark):
    rows = [
        _cohort_row(1, "P1", 1, 0), _cohort_row(1, "P1", 0, 1),
        _cohort_row(2, "P2", 0, 1), _cohort_row(2, "P2", 0, 1),
    ]
    linked = _cohort(spark, rows)
    got = sorted((r.encounter_id, r.admission, r.ed) for r in co.merge_encounters(linked).collect())
    assert got == [(1, 1, 1), (2, 0, 1), (2, 0, 1)]


def test_recode_race(spark):
    df = spark.createDataFrame(
        [("Hispanic", "Black or African American"), (None, "Black or African American"), (None, None),
         ("hispanic", "Black Or African American")],
        "ethnicity string, race string",
    )
    got = [r.g for r in df.select(co.recode_race(F.col("ethnicity"), F.col("race")).alias("g")).collect()]
    assert got == ["Hispanic", "Black", "Other", "Other"]


def test_number_within_groups_matches_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"g{rnd.randrange(20)}", None if i % 50 == 0 else "x", f"p{i:05d}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, h string, person_id string")
    got = number_within_groups(df, ["g", "h"], "person_id", "n", partitions=7)
    ref = df.withColumn("n", F.row_number().over(Window.partitionBy("g", "h").orderBy("person_id")))
    def key(r):
        return (r.g, r.h or "", r.person_id, r.n)

    assert sorted(got.collect(), key=key) == sorted(ref.collect(), key=key)


def test_population_frame_seats_and_overflows(spark):
    strata = spark.createDataFrame([("S School", "Other", "Female", 2)], "school string, race string, gender string, students long")
    merged = _cohort(
        spark, [_cohort_row(i, f"P{i}", 0, 1, school="S School", race="Other") for i in (1, 2, 3)]
    ).select(*co.MERGED_COLUMNS)
    types = spark.createDataFrame([("1", "S School", "Elementary", "K-6")], SCHEMAS["school_types"])
    slots = pop.student_slots(strata)
    numbered = co.assign_slots(merged, 4)
    frame = co.population_frame(slots, numbered, merged, types).collect()
    assert len(frame) == 2 and {r.school for r in frame} == {"S"}
    over = co.slot_overflow(numbered, pop.stratum_sizes(strata)).collect()
    assert [(r.person_id, r.reason) for r in over] == [("P3", "stratum full")]


def test_stratum_report_counts_every_encounter(spark):
    strata = spark.createDataFrame([("S", "Other", "Female", 4)], "school string, race string, gender string, students long")
    merged = _cohort(
        spark, [_cohort_row(1, "P1", 1, 0, race="Other"), _cohort_row(2, "P1", 0, 1, race="Other")]
    ).select(*co.MERGED_COLUMNS)
    types = spark.createDataFrame([("1", "S", "Elementary", "K-6")], SCHEMAS["school_types"])
    frame = co.population_frame(pop.student_slots(strata), co.assign_slots(merged, 2), merged, types)
    r = rep.stratum_report(frame).first()
    assert (r.students, r.patients, r.encounters, r.patient_rate, r.encounter_rate) == (4, 1, 2, 250.0, 500.0)


def test_null_safe_join_matches_nulls(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("x", 20)], "k string, b int")
    got = sorted((r.k or "", r.a, r.b) for r in join_null_safe(a, b, ["k"]).collect())
    assert got == [("", 1, 10), ("x", 2, 20)]


def test_quarantine_finds_only_bad_cells(spark):
    df = _headcount(spark, grade_k="12", grade_1="< 10", grade_2="1,02", female=" 5", male="NC")
    got = sorted((r.column_name, r.value) for r in pop.invalid_cells(df).collect())
    assert got == [("female", " 5"), ("grade_2", "1,02"), ("male", "NC")]
    typed = pop.typed_headcounts(df).first()
    assert typed.grade_k == 12 and typed.grade_1 is None and typed.grade_1_suppressed is True
    assert len(COUNT_COLUMNS) == 19


def test_fills_for_suppressed_margins_are_opt_in(spark):
    from cohortframe.config import StudyParams

    df = _headcount(spark, male="60", female="40", black="< 10", latino="5")
    assert _strata(df) == {
        ("Black", "Male"): None, ("Black", "Female"): None, ("Other", "Male"): None,
        ("Other", "Female"): None, ("Hispanic", "Male"): 3, ("Hispanic", "Female"): 2,
    }
    filled = {(r.race, r.gender): r.students for r in pop.school_strata(df, StudyParams(count_fills=(("black", 0.0),))).collect()}
    assert filled[("Black", "Male")] == 0 and filled[("Other", "Male")] == 57 and filled[("Other", "Female")] == 38


def test_exclusions_can_ignore_case(spark):
    from cohortframe.functions.text import contains_any

    df = spark.createDataFrame([("Urgent Care",), ("MAIN ED",), (None,)], "site string")
    exact = [r.x for r in df.select(contains_any("site", ["URGENT"]).alias("x")).collect()]
    loose = [r.x for r in df.select(contains_any("site", ["URGENT"], case_sensitive=False).alias("x")).collect()]
    assert exact == [False, False, None] and loose == [True, False, None]


def test_ingest_fails_when_a_building_repeats(spark):
    from cohortframe.plans import study
    from cohortframe.session import run_folder

    folder = run_folder(spark, "test_dup_headcounts")
    _headcount(spark, grade_k="10").unionByName(_headcount(spark, grade_k="12")).write.parquet(
        f"{folder}/headcounts.parquet"
    )
    with pytest.raises(ValueError):
        study.ingest_headcounts(spark, folder)


def test_roster_fails_on_an_unusable_estimate(spark):
    strata = pop.school_strata(_headcount(spark, male="< 10", female="40", black="5", latino="3"))
    assert {r.students for r in strata.collect()} == {None}
    with pytest.raises(Exception):
        pop.student_slots(strata).collect()


def test_cohorts_do_not_depend_on_the_session_time_zone(spark, sf001):
    from cohortframe.plans import study

    counts = set()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            counts.add((study.emergency_cohort(spark, sf001).count(), study.inpatient_cohort(spark, sf001).count()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(counts) == 1


def test_negative_stratum_fails_sizes_too(spark):
    from cohortframe.operators.population import stratum_sizes

    strata = spark.createDataFrame([("A", "Black", "Female", -1)], "school string, race string, gender string, students long")
    with pytest.raises(Exception, match="without a usable student estimate"):
        stratum_sizes(strata).collect()


def test_digits_before_a_line_break_are_no_count(spark):
    from cohortframe.functions.text import parse_count

    cells = spark.createDataFrame([("12",), ("12\n",)], "cell string")
    assert [r[0] for r in cells.select(parse_count("cell")).collect()] == [12, None]
