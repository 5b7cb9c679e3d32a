"""How the selection steps thin out both feeds, and what the text rule changes.

Both jobs read each feed once: every source row gets the furthest step it
reaches, or its verdict under both text rules, as a column.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.config import DEFAULT, StudyParams
from cohortframe.functions.dates import zoneless
from cohortframe.operators.cohort import emergency_conditions, enrolled_schools, inpatient_condition, with_unit_rules

#: Selection steps of each feed, in order.
STEPS = {
    "ed": ["all", "patient", "demographics", "since", "disposition", "site", "room", "diagnosis", "linked", "merged"],
    "inpatient": ["all", "patient", "demographics", "since", "diagnosis_or_unit", "linked", "merged"],
}


def registry(persons: DataFrame, demographics: DataFrame, membership: DataFrame, key: str) -> DataFrame:
    """Per ``key`` of a patient: ``described`` (has a race/ethnicity row), ``enrolled`` (is also matched to a school).

    One row for each key, also where several patients share it: a record counts
    as far as the patient who gets furthest.
    """
    described = demographics.select("person_id").distinct().withColumn("described", F.lit(True))
    enrolled = enrolled_schools(membership).select("person_id").distinct().withColumn("enrolled", F.lit(True))
    both = persons.join(described, "person_id", "left").join(enrolled, "person_id", "left")
    return both.groupBy(key).agg(
        F.coalesce(F.max("described"), F.lit(False)).alias("described"),
        F.coalesce(F.max(F.col("described") & F.col("enrolled")), F.lit(False)).alias("enrolled"),
    )


def steps_reached(feed: DataFrame, patients: DataFrame, key: str, name: str, conditions: list[Column]) -> DataFrame:
    """``rows`` of ``feed`` by encounter, patient and the last ``step`` that they reach before merging."""
    tests = [F.col("described").isNotNull(), F.col("described"), *conditions, F.col("enrolled")]
    step = F.when(~F.coalesce(tests[0], F.lit(False)), 1)
    for at, test in enumerate(tests[1:], 2):
        step = step.when(~F.coalesce(test, F.lit(False)), at)
    reached = feed.join(patients, key, "left").withColumn("step", step.otherwise(len(tests) + 1))
    return reached.groupBy(F.lit(name).alias("feed"), "encounter_id", F.col(key).alias("patient"), "step").agg(F.count("*").alias("rows"))


def reached_by_both(
    visits: DataFrame, stays: DataFrame, persons: DataFrame, demographics: DataFrame, membership: DataFrame, unit_rules: DataFrame,
    params: StudyParams = DEFAULT,
) -> DataFrame:
    """:func:`steps_reached` of both feeds."""
    ed = steps_reached(
        visits, registry(persons, demographics, membership, "record_no"), "record_no", "ed", list(emergency_conditions(params).values())
    )
    since = F.col("admitted_at") >= zoneless(params.since)
    inpatient = steps_reached(
        with_unit_rules(stays, unit_rules), registry(persons, demographics, membership, "person_id"), "person_id", "inpatient",
        [since, inpatient_condition(params)],
    )
    return ed.unionByName(inpatient)


def attrition(reached: DataFrame) -> DataFrame:
    """Rows, encounters and patients left after each step of both feeds, zeros included.

    ``reached`` should be a written table, as it is read four times. Merging
    drops the linked emergency rows of encounters that have a linked inpatient
    row. An encounter or patient counts for every step up to the furthest one
    that any of its rows reaches.
    """
    linked = {feed: len(steps) - 1 for feed, steps in STEPS.items()}
    admitted = reached.where((F.col("feed") == "inpatient") & (F.col("step") == linked["inpatient"]))
    admitted = admitted.select("encounter_id").distinct().withColumn("admitted", F.lit(True))
    stays_in = ((F.col("feed") == "inpatient") & (F.col("step") == linked["inpatient"])) | (
        (F.col("feed") == "ed") & (F.col("step") == linked["ed"]) & F.col("admitted").isNull()
    )
    final = reached.join(admitted, "encounter_id", "left").withColumn("step", F.col("step") + F.when(stays_in, 1).otherwise(0))

    def histogram(of: str | None, name: str) -> DataFrame:
        if of is None:
            return final.groupBy("feed", "step").agg(F.sum("rows").alias("n")).withColumn("measure", F.lit(name))
        furthest = final.groupBy("feed", of).agg(F.max("step").alias("step"))
        return furthest.groupBy("feed", "step").agg(F.count("*").alias("n")).withColumn("measure", F.lit(name))

    counts = histogram(None, "rows").unionByName(histogram("encounter_id", "encounters")).unionByName(histogram("patient", "patients"))
    names = [(feed, at, name) for feed, steps in STEPS.items() for at, name in enumerate(steps, 1)]
    steps = reached.sparkSession.createDataFrame(names, "feed string, at int, name string")

    def total(measure: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("measure") == measure) & (F.col("step") >= F.col("at")), F.col("n"))), F.lit(0)).cast("long").alias(measure)

    return steps.join(counts, "feed", "left").groupBy("feed", F.col("at").alias("step"), "name").agg(total("rows"), total("encounters"), total("patients"))


def case_rule_differences(
    visits: DataFrame, stays: DataFrame, persons: DataFrame, demographics: DataFrame, unit_rules: DataFrame, params: StudyParams = DEFAULT
) -> DataFrame:
    """Encounters that a cohort includes only if text is compared by case, or only if A-Z equals a-z.

    A database may compare text either way. An encounter is included if any of
    its rows is. Repeated rows add nothing.
    """
    exact, loose = replace(params, match_case=True), replace(params, match_case=False)
    described = persons.join(demographics.select("person_id"), "person_id", "left_semi")

    def differing(feed: DataFrame, key: str, name: str, by_case: Column, any_case: Column) -> DataFrame:
        rows = feed.select("encounter_id", key, F.coalesce(by_case, F.lit(False)).alias("by_case"), F.coalesce(any_case, F.lit(False)).alias("any_case"))
        known = rows.where("by_case or any_case").join(described.select(key), key, "left_semi")
        found = known.groupBy("encounter_id").agg(F.max("by_case").alias("by_case"), F.max("any_case").alias("any_case")).where("by_case <> any_case")
        return found.select(F.lit(name).alias("feed"), "encounter_id", F.when(F.col("by_case"), "case counts").otherwise("case ignored").alias("included_if"))

    tests = [reduce(and_, emergency_conditions(p).values()) for p in (exact, loose)]
    ed = differing(visits, "record_no", "ed", *tests)
    recent = with_unit_rules(stays.where(F.col("admitted_at") >= zoneless(params.since)), unit_rules)
    return ed.unionByName(differing(recent, "person_id", "inpatient", inpatient_condition(exact), inpatient_condition(loose)))
