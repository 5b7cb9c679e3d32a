"""Selection steps, text rules, spelling repairs and the release of the study."""

import datetime as dt

import pytest
from frames import rows_of_spark
from pyspark.sql import functions as F

from cohortframe.operators.address import street_repair_proposals
from cohortframe.operators.attrition import case_rule_differences
from cohortframe.plans import study
from cohortframe.session import run_folder
from cohortframe.sources.sinks import read_report_csv
from cohortframe.sources.tables import SCHEMAS


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_attrition_never_rises_and_ends_at_the_merged_encounters(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = study.cohort_attrition(spark, data_dir).orderBy("feed", "step").collect()
    assert len(rows) == 17
    for one, other in zip(rows, rows[1:]):
        assert one.feed != other.feed or all(one[c] >= other[c] for c in ("rows", "encounters", "patients"))
    merged = study.Study(spark, data_dir).merged.select("encounter_id").distinct().count()
    assert sum(r.encounters for r in rows if r.name == "merged") == merged


def table(spark, name, rows):
    """A table of the given columns, the others null."""
    fields = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)


def test_case_rule_of_each_field(spark):
    """Visits and stays made up for the test, each decided by one field."""
    at = dt.datetime(2020, 5, 1)
    good = {"disposition": "Home", "site": "Main", "room": "R 1", "dx_code": "F32.9", "record_no": "r1", "arrived_at": at}
    changes = [
        {}, {"dx_code": "f32.9"}, {"dx_code": "r45.1"}, {"site": "Urgent Care"}, {"room": "Hand 2"}, {"disposition": "left, lwbs"},
        {"disposition": "ed dismiss - never arrived"}, {"site": "URGENT"}, {"dx_code": None}, {"record_no": "R1", "dx_code": "f1"},
        {"room": "GʀN"}, {"dx_code": "f1", "site": "urgent"}, {"dx_code": "f1", "arrived_at": dt.datetime(2018, 5, 1)},
    ]
    visits = table(spark, "visits", [good | c | {"encounter_id": i} for i, c in enumerate(changes)] * 2)
    stay = {"person_id": "p1", "admitted_at": at, "unit": "ICU", "dx_code": "J1"}
    stays = table(spark, "stays", [stay | c | {"encounter_id": i} for i, c in enumerate([{}, {"unit": "psych"}, {"unit": "PSYCH"}, {"dx_code": "f2"}, {"dx_code": None, "unit": "pSych"}, {"unit": "old"}])])
    rules = table(spark, "unit_rules", [{"unit": "Psych", "from_inclusive": True, "to_inclusive": True}, {"unit": "Old", "to_ts": at, "from_inclusive": True, "to_inclusive": False}])
    persons = table(spark, "persons", [{"person_id": "p1", "record_no": "r1"}])
    found = case_rule_differences(visits, stays, persons, table(spark, "demographics", [{"person_id": "p1"}] * 2), rules).collect()
    counts, ignored = ("ed", "case counts"), ("ed", "case ignored")
    expected = {(*ignored, 1), (*ignored, 2), (*counts, 3), (*counts, 4), (*counts, 5), (*counts, 6)} | {("inpatient", "case ignored", i) for i in (1, 2, 3, 4)}
    assert sorted((r.feed, r.included_if, r.encounter_id) for r in found) == sorted(expected)


def edits(a, b):
    """Edit distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_street_repairs_like_brute_force(spark):
    names = ["Quarry Pl", "Quary Pl", "Quarrys Pl", "quarry Pl", "Élan Way", "Elan Way", "Elän Wey", "Mill", "Mil Run", " Mill", "A", "B", ""]
    place = ("Riverton", "NE", "68100")
    points = [(f"{n} {name}", *place) for n in (1, 2) for name in names[n::2]] + [("Mill", *place), ("1 Quarry Pl", "Ashby", "NE", "68100")]
    keys = [(f"{n} {name}", *place) for n in (1, 2, 3) for name in names] + [("Mil", *place), ("1 Quarr Pl", "Ashby", None, "68100"), ("1 Quarr Pl", "Ashby", "NE", "68100")]
    expected = {}
    for street, *rest in set(keys) - set(points):
        near = {}
        for other, *there in set(points):
            if None not in rest and rest == there and " " in street and " " in other and street.split(" ")[0] == other.split(" ")[0]:
                pair = street.split(" ", 1)[1], other.split(" ", 1)[1]
                near[pair] = edits(*pair)
        least = min(near.values(), default=3)
        for pair, distance in near.items():
            if distance == least <= 2:
                expected[*pair, distance] = expected.get((*pair, distance), 0) + 1
    columns = "street string, city string, state string, postal string"
    twice = spark.createDataFrame([("osm", *p) for p in points] + [("census", *p) for p in points], f"source string, {columns}")
    found = street_repair_proposals(spark.createDataFrame(keys, columns), twice)
    assert {tuple(r)[:3]: r.addresses for r in found.collect()} == expected


def test_release(spark, sf001):
    s = study.Study(spark, sf001)
    folder = run_folder(spark, "release_test")
    dashboard = s.release(folder)
    assert rows_of_spark(dashboard.drop("area")) == rows_of_spark(study.population_frame(spark, sf001))
    assert dashboard.where(F.col("area").isNull() != F.col("encounter_id").isNull()).isEmpty()
    people = dashboard.where("encounter_id is not null").groupBy("personal_id").agg(F.count_distinct("area").alias("areas"))
    assert people.where("areas <> 1").isEmpty()
    homes = study.encounter_areas(spark, sf001).select("encounter_id", F.col("person_id").alias("personal_id"), "area").distinct()
    assert dashboard.where("encounter_id is not null").select("encounter_id", "personal_id", "area").distinct().exceptAll(homes).isEmpty()
    assert rows_of_spark(spark.read.parquet(f"{folder}/stratum_report")) == rows_of_spark(study.stratum_report(spark, sf001))
    expected = study.grade_report(spark, sf001)
    assert rows_of_spark(read_report_csv(spark, f"{folder}/grade_report", expected.schema)) == rows_of_spark(expected)
