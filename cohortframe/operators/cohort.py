"""Encounter cohorts: selection, linking to enrolled students, merging and seating.

The two hospital feeds (emergency visits and inpatient stays) are joined to
the patient registry and the race/ethnicity mapping, filtered to
mental-health encounters, linked to matched students and merged so that an
admission through the emergency department is one inpatient row carrying
both flags. Patients are then numbered within their school, race and gender
stratum and seated in the student slots of the population frame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.config import DEFAULT, StudyParams
from cohortframe.functions.dates import zoneless
from cohortframe.functions.text import contains_any, equals_any, folded, remove_first, starts_with_any
from cohortframe.operators.relational import keep_group_max, number_within_groups

ADDRESS = ["street", "city", "state", "postal"]
ED_COLUMNS = [
    "encounter_id", "person_id", "gender", "ethnicity", "race", "birth_date", "contact_date",
    "discharge_date", "disposition", "street", "city", "state", "postal", "dx_code", "dx_name",
    "category", "admission", "ed",
]
INPATIENT_COLUMNS = [c for c in ED_COLUMNS if c not in ("discharge_date", "disposition")]
MERGED_COLUMNS = [
    "encounter_id", "person_id", "gender", "race", "birth_date", "contact_date", "category",
    "admission", "ed", "school",
]
#: What merging needs of a linked encounter.
MERGED_FROM = [*MERGED_COLUMNS, "ethnicity"]
STRATUM = ["school", "race", "gender"]


def patient_profile(persons: DataFrame, demographics: DataFrame) -> DataFrame:
    """Registry rows with their race/ethnicity rows (inner: a person without one is lost).

    Shared by both cohorts; Spark reuses its shuffle on ``person_id``.
    """
    p = persons.select("person_id", "record_no", "gender", "birth_date", *ADDRESS)
    return p.join(demographics.select("person_id", "ethnicity", "race"), "person_id", "inner")


def mental_health_dx(code: Column, params: StudyParams) -> Column:
    return starts_with_any(code, params.dx_prefixes, params.match_case)


def emergency_conditions(params: StudyParams) -> dict[str, Column]:
    """What a visit must meet to be in the emergency cohort, by name and in order; null where a text is missing."""
    case = params.match_case
    return {
        "since": F.col("arrived_at") >= zoneless(params.since),
        "disposition": ~contains_any("disposition", params.ed_disposition_contains, case)
        & ~equals_any("disposition", params.ed_disposition_equals, case),
        "site": ~contains_any("site", params.ed_site_contains, case),
        "room": ~contains_any("room", params.ed_room_contains, case),
        "diagnosis": mental_health_dx(F.col("dx_code"), params),
    }


def categories_lookup(dx_categories: DataFrame, params: StudyParams) -> DataFrame:
    """Diagnosis code to category.

    Already-prepared lookups (with ``_cat_code``) pass through, so one can
    serve both cohorts.
    """
    if "_cat_code" in dx_categories.columns:
        return dx_categories
    cats = dx_categories.select(F.col("dx_code").alias("_cat_code"), "category")
    return cats


def emergency_cohort(
    visits: DataFrame,
    persons: DataFrame,
    demographics: DataFrame,
    dx_categories: DataFrame,
    params: StudyParams = DEFAULT,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Mental-health emergency visits since ``params.since`` of known patients.

    Visit-side filters run before the joins and reach the parquet scan; a null
    in any tested field drops the visit. Repeated visit rows stay, and a
    patient with two race/ethnicity rows gives two rows. The category comes
    from the whole diagnosis text, so a list of codes gets none.
    """
    v = visits.where(reduce(and_, emergency_conditions(params).values())).select(
        "encounter_id", "record_no",
        F.to_date("arrived_at").alias("contact_date"),
        F.to_date("discharged_at").alias("discharge_date"),
        "disposition", "dx_code", "dx_name",
    )
    prof = profile if profile is not None else patient_profile(persons, demographics)
    joined = v.join(prof, "record_no", "inner")
    cats = categories_lookup(dx_categories, params)
    out = joined.join(cats, joined["dx_code"] == cats["_cat_code"], "left")
    return out.select(
        *[c for c in ED_COLUMNS if c not in ("admission", "ed")],
        F.lit(0).alias("admission"),
        F.lit(1).alias("ed"),
    )


def within_bounds(rule: Callable[[str], Column], moment: Column) -> Column:
    """Whether a dated rule holds at ``moment``; ``rule`` gives the rule's columns by name.

    A from bound holds when moment > from_ts (>= if inclusive), a to bound when
    moment < to_ts (<= if inclusive); a null bound is open.
    """
    lo, hi = rule("from_ts"), rule("to_ts")
    from_ok = lo.isNull() | F.when(rule("from_inclusive"), moment >= lo).otherwise(moment > lo)
    to_ok = hi.isNull() | F.when(rule("to_inclusive"), moment <= hi).otherwise(moment < hi)
    return from_ok & to_ok


def unit_rule_matches(stays: DataFrame, unit_rules: DataFrame, params: StudyParams) -> DataFrame:
    """Stays with ``_rule_unit`` set when a dated unit rule holds at admission."""
    r = unit_rules.select(
        F.col("unit").alias("_rule_unit"), "from_ts", "to_ts", "from_inclusive", "to_inclusive"
    )
    same = folded(stays["unit"], params.match_case) == folded(r["_rule_unit"], params.match_case)
    return stays.join(r, same & within_bounds(r.__getitem__, stays["admitted_at"]), "left").drop(
        "from_ts", "to_ts", "from_inclusive", "to_inclusive"
    )


def with_unit_rules(stays: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Stays with ``unit_rules``: all rules of their unit, ignoring case. No stay is repeated."""
    rules = unit_rules.groupBy(folded("unit").alias("_unit")).agg(F.collect_list(F.struct(*unit_rules.columns)).alias("unit_rules"))
    return stays.join(rules, folded(stays["unit"]) == rules["_unit"], "left").drop("_unit")


def inpatient_condition(params: StudyParams) -> Column:
    """Whether a stay of :func:`with_unit_rules` has a mental-health diagnosis or a dated unit rule."""

    def holds(rule: Column) -> Column:
        same = folded(rule["unit"], params.match_case) == folded("unit", params.match_case)
        return same & within_bounds(rule.__getitem__, F.col("admitted_at"))

    return F.coalesce(mental_health_dx(F.col("dx_code"), params), F.lit(False)) | F.coalesce(F.exists("unit_rules", holds), F.lit(False))


def inpatient_cohort(
    stays: DataFrame,
    persons: DataFrame,
    demographics: DataFrame,
    dx_categories: DataFrame,
    unit_rules: DataFrame,
    params: StudyParams = DEFAULT,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Inpatient stays since ``params.since`` with a mental-health diagnosis or unit.

    Rows identical in every output column appear once: stay rows that differ
    only in unit or load time collapse, transfers with another diagnosis do
    not. The stay side is deduplicated before the joins to shrink the shuffle,
    and once more at the end for repeated race/ethnicity rows.
    """
    s = stays.where(F.col("admitted_at") >= zoneless(params.since))
    s = unit_rule_matches(s, unit_rules, params)
    s = s.where(mental_health_dx(F.col("dx_code"), params) | F.col("_rule_unit").isNotNull())
    s = s.select(
        "encounter_id", "person_id",
        F.to_date("birth_date").alias("stay_birth_date"),
        F.to_date("admitted_at").alias("contact_date"),
        "dx_code", "dx_name",
    ).distinct()
    prof = profile if profile is not None else patient_profile(persons, demographics)
    joined = s.join(prof.drop("birth_date", "record_no"), "person_id", "inner")
    cats = categories_lookup(dx_categories, params)
    out = joined.join(cats, joined["dx_code"] == cats["_cat_code"], "left")
    out = out.withColumnRenamed("stay_birth_date", "birth_date")
    return out.select(
        *[c for c in INPATIENT_COLUMNS if c not in ("admission", "ed")],
        F.lit(1).alias("admission"),
        F.lit(0).alias("ed"),
    ).distinct()


def enrolled_schools(membership: DataFrame) -> DataFrame:
    """Distinct (person_id, school) pairs of the match file with a school."""
    return membership.where(F.col("school").isNotNull()).select("person_id", "school").distinct()


def both_cohorts(ed: DataFrame, inpatient: DataFrame) -> DataFrame:
    """Union by column name; emergency-only columns are null for stays."""
    return ed.unionByName(inpatient, allowMissingColumns=True)


def link_members(encounters: DataFrame, membership: DataFrame) -> DataFrame:
    """Encounters of matched students, one row per encounter and school."""
    return encounters.join(enrolled_schools(membership), "person_id", "inner")


def unlinked(encounters: DataFrame, membership: DataFrame) -> DataFrame:
    """Encounters whose patient matches no student with a school."""
    return encounters.join(enrolled_schools(membership).select("person_id").distinct(), "person_id", "left_anti")


def recode_race(ethnicity: Column, race: Column) -> Column:
    """'Hispanic' for Hispanic ethnicity, else 'Black' for Black race, else 'Other'."""
    return (
        F.when(ethnicity == "Hispanic", F.lit("Hispanic"))
        .when(race == "Black or African American", F.lit("Black"))
        .otherwise(F.lit("Other"))
    )


def merge_encounters(linked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Merge the feeds per encounter: ed becomes the group's maximum and only
    rows with the group's highest admission flag stay (ties stay, repeats stay).
    Race is recoded to the study's three groups and ethnicity dropped.
    The encounter id must be non-null (both feeds guarantee it); the maxima
    are joined back on plain equality, which adaptive execution can split
    when one encounter holds many rows.
    """
    merged = keep_group_max(linked, ["encounter_id"], "admission", spread_cols=["ed"])
    merged = merged.withColumn("race", recode_race(F.col("ethnicity"), F.col("race")))
    cols = MERGED_COLUMNS + [c for c in (keep or []) if c not in MERGED_COLUMNS]
    return merged.select(*cols)


def assign_slots(merged: DataFrame, partitions: int, params: StudyParams = DEFAULT) -> DataFrame:
    """Number distinct patients 1..k within (school, race, gender) by ascending person_id."""
    patients = merged.select("person_id", *STRATUM).distinct()
    return number_within_groups(patients, STRATUM, "person_id", "slot_no", partitions)


def population_frame(
    slots: DataFrame,
    numbered: DataFrame,
    merged: DataFrame,
    school_types: DataFrame,
    params: StudyParams = DEFAULT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every student slot, seated with the patient numbered into it, with that
    patient's encounters; an empty slot is one row with null encounter fields.
    Columns of ``merged`` in ``keep`` come along.

    Slots of schools without a type row are dropped, then report labels are
    shortened. Patients numbered past their stratum's slots are not seated
    (see :func:`slot_overflow`).
    """
    patients = numbered.withColumnRenamed("slot_no", "student_id")
    enc = merged.select("person_id", *STRATUM, "encounter_id", "contact_date", "category", "admission", "ed", *keep)
    frame = slots.join(patients.join(enc, ["person_id", *STRATUM]), [*STRATUM, "student_id"], "left")
    synthetic = F.concat(
        F.lit("slot:"), F.col("school"), F.lit("|"), F.col("race"), F.lit("|"),
        F.col("gender"), F.lit("|"), F.col("student_id").cast("string"),
    )
    frame = frame.withColumn("personal_id", F.coalesce(F.col("person_id"), synthetic))
    types = school_types.select("school", "school_type").distinct()
    frame = frame.join(types, "school", "inner")
    label = F.col("school")
    for token in params.report_label_removals:
        label = remove_first(label, token)
    is_patient = (F.col("admission") == 1) | (F.col("ed") == 1)
    return frame.select(
        label.alias("school"), "race", "gender", "encounter_id", "contact_date", "category",
        "admission", "ed", *keep, "personal_id", "school_type",
        F.when(is_patient, F.col("personal_id")).alias("patient_id"),
    )


def slot_overflow(numbered: DataFrame, sizes: DataFrame) -> DataFrame:
    """Numbered patients with no slot: past the stratum's size, or no stratum at all."""
    j = numbered.join(sizes, STRATUM, "left")
    unseated = j.where(F.col("slots").isNull() | (F.col("slot_no") > F.col("slots")))
    reason = F.when(F.col("slots").isNull() | (F.col("slots") <= 0), F.lit("no stratum")).otherwise(
        F.lit("stratum full")
    )
    return unseated.select("person_id", *STRATUM, "slot_no", reason.alias("reason"))
