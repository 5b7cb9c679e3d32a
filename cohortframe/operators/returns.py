"""Returns to the hospital: for each stay, the patient's next encounter soon after discharge.

The next encounter is found without sorting all of a patient's encounters in
one task, as one patient number may hold a large share of them: windows run
over single days of a patient, and a small table with one row for each patient
and day tells what follows on later days.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.config import DEFAULT, StudyParams
from cohortframe.functions.dates import zoneless
from cohortframe.operators.cohort import emergency_conditions, inpatient_condition, with_unit_rules


def cohort_starts(
    visits: DataFrame, stays: DataFrame, profile: DataFrame, unit_rules: DataFrame, params: StudyParams = DEFAULT
) -> DataFrame:
    """``person_id``, ``encounter_id``, ``started_at`` and ``admitted`` of everything in either cohort, one row each.

    An encounter starts at the earliest time of the rows that put it in a
    cohort; it is ``admitted`` if the inpatient cohort has it. ``profile`` has
    the patients with a race/ethnicity row.
    """
    patients = profile.select("person_id", "record_no").distinct()
    ed = visits.where(reduce(and_, emergency_conditions(params).values())).join(patients, "record_no")
    ed = ed.select("person_id", "encounter_id", F.col("arrived_at").alias("at"), F.lit(False).alias("stay"))
    recent = with_unit_rules(stays.where(F.col("admitted_at") >= zoneless(params.since)), unit_rules)
    inpatient = recent.where(inpatient_condition(params)).join(patients, "person_id", "left_semi")
    both = ed.unionByName(inpatient.select("person_id", "encounter_id", F.col("admitted_at").alias("at"), F.lit(True).alias("stay")))
    return both.groupBy("person_id", "encounter_id").agg(F.min("at").alias("started_at"), F.max("stay").alias("admitted"))


def next_encounters(discharges: DataFrame, starts: DataFrame, within: dt.timedelta) -> DataFrame:
    """``discharges`` with the patient's next other encounter that starts after ``discharged_at``, at most ``within`` later.

    Both have one row for each ``person_id`` and ``encounter_id``. Of encounters
    that start together the smallest id counts. Adds ``next`` (``started_at``,
    ``encounter_id``, ``admitted``), null without a return.

    Every row looks back from later times to earlier ones. The encounter seen
    last is the next one; the one before it is kept too, in case the next one is
    the discharged encounter itself, recorded as starting after its own end.
    """
    event = F.struct("started_at", "encounter_id", "admitted")
    queries = discharges.select("person_id", F.col("discharged_at").alias("at"), F.col("encounter_id").alias("own"), F.lit(None).cast(starts.select(event).schema[0].dataType).alias("event"))
    events = starts.select("person_id", F.col("started_at").alias("at"), F.lit(None).cast("long").alias("own"), event.alias("event"))
    rows = queries.unionByName(events).withColumn("day", F.to_date("at"))
    # Of rows at one moment the discharges come first: what starts then is not after them.
    later = Window.partitionBy("person_id", "day").orderBy(F.desc("at"), F.desc_nulls_first("event")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("then", F.last("event", ignorenulls=True).over(later))
    two = F.when(F.col("event").isNotNull(), F.struct("event", "then"))
    rows = rows.withColumn("same_day", F.last(two, ignorenulls=True).over(later))

    # One row for each patient and day with an encounter or discharge.
    days = rows.groupBy("person_id", "day").agg(F.min(two).alias("first"))
    later_days = Window.partitionBy("person_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("after", F.last("first.event", ignorenulls=True).over(later_days))
    two = F.when(F.col("first").isNotNull(), F.struct(F.col("first.event").alias("event"), F.coalesce("first.then", "after").alias("then")))
    days = days.select("person_id", "day", F.last(two, ignorenulls=True).over(later_days).alias("later_day"))

    found = rows.where("own is not null").join(days, ["person_id", "day"])
    following = F.array("same_day.event", "same_day.then", "later_day.event", "later_day.then")
    other = F.filter(following, lambda e: e["encounter_id"] != F.col("own"))
    soon = F.get(other, 0)
    return found.select("person_id", F.col("own").alias("encounter_id"), F.col("at").alias("discharged_at"), F.when(soon["started_at"] <= F.col("at") + F.lit(within), soon).alias("next"))


def returns_after_discharge(stays: DataFrame, starts: DataFrame, within: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """For each inpatient stay of ``starts``: the first return within the given time after discharge, or nulls.

    A stay ends at the latest discharge of all its rows in ``stays``; a stay
    without any is left out. Returns count on their own as stays, too.
    """
    ends = stays.groupBy("person_id", "encounter_id").agg(F.max("discharged_at").alias("discharged_at")).where("discharged_at is not null")
    discharges = ends.join(starts.where("admitted").select("person_id", "encounter_id"), ["person_id", "encounter_id"])
    found = next_encounters(discharges, starts, within)
    return found.select(
        "person_id", "encounter_id", "discharged_at", F.col("next.encounter_id").alias("return_encounter_id"),
        F.col("next.started_at").alias("returned_at"), F.col("next.admitted").alias("readmitted"),
    )
