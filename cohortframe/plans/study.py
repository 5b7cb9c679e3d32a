"""The study's jobs, composed from the operators.

:class:`Study` wires the input tables of one data folder to the operators and
builds the shared intermediate frames (cohorts, linked and merged
encounters, population frame, located addresses) once per run. The
module-level functions take ``(spark, data_dir)`` and return one result
each; they are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.config import DEFAULT, StudyParams
from cohortframe.functions.dates import grade_number, zoneless
from cohortframe.operators import address as addr
from cohortframe.operators import attrition as attr
from cohortframe.operators import cohort as co
from cohortframe.operators import population as pop
from cohortframe.operators import reports as rep
from cohortframe.operators import returns as ret
from cohortframe.operators import spatial as sp
from cohortframe.operators.ratios import adjusted_rate_ratios as adjusted_ratios
from cohortframe.operators.standardized import area_patient_ratios as ratios_by_area
from cohortframe.session import checkpointed, run_folder
from cohortframe.sources.sinks import read_report_csv, write_report_csv, write_table, write_table_and_read
from cohortframe.sources.tables import Tables

KEY = addr.KEY


class Study:
    def __init__(self, spark: SparkSession, data_dir: str, params: StudyParams = DEFAULT):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.p = params

    @property
    def partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    # ---- cohorts -------------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return co.patient_profile(self.t.persons, self.t.demographics)

    @cached_property
    def categories(self) -> DataFrame:
        """The category lookup of both cohorts."""
        return co.categories_lookup(self.t.dx_categories, self.p)

    @cached_property
    def ed(self) -> DataFrame:
        t = self.t
        return co.emergency_cohort(t.visits, t.persons, t.demographics, self.categories, self.p, self.profile)

    @cached_property
    def inpatient(self) -> DataFrame:
        t = self.t
        return co.inpatient_cohort(
            t.stays, t.persons, t.demographics, self.categories, t.unit_rules, self.p, self.profile
        )

    @cached_property
    def cohorts(self) -> DataFrame:
        return co.both_cohorts(self.ed, self.inpatient)

    @cached_property
    def linked(self) -> DataFrame:
        """Both cohorts linked to matched students, all cohort columns plus school."""
        return co.link_members(self.cohorts, self.t.membership)

    @cached_property
    def merged_wide(self) -> DataFrame:
        """Merged encounters, keeping the raw home address for area assignment.

        The linked rows are checkpointed first: the merge joins a per-encounter
        aggregate back to them, and without it both sides would rerun the
        cohort joins.
        """
        return co.merge_encounters(checkpointed(self.linked.select(*co.MERGED_FROM, *KEY)), keep=KEY)

    @cached_property
    def merged(self) -> DataFrame:
        return self.merged_wide.select(*co.MERGED_COLUMNS)

    @cached_property
    def graded(self) -> DataFrame:
        return rep.with_school_grade(self.merged, self.p)

    # ---- denominators --------------------------------------------------
    @cached_property
    def enrollment(self) -> DataFrame:
        return pop.grade_enrollment(self.t.headcounts, district=self.p.district)

    @cached_property
    def strata(self) -> DataFrame:
        return pop.school_strata(self.t.headcounts, self.p)

    @cached_property
    def slots(self) -> DataFrame:
        return pop.student_slots(self.strata, self.p, self.partitions)

    def numbered(self, merged: DataFrame | None = None) -> DataFrame:
        return co.assign_slots(merged if merged is not None else self.merged, self.partitions, self.p)

    def frame(self, materialize: bool = False) -> DataFrame:
        merged = self.merged
        if materialize:
            merged = write_table_and_read(merged, run_folder(self.spark, "merged_encounters"))
        return co.population_frame(self.slots, self.numbered(merged), merged, self.t.school_types, self.p)

    # ---- addresses and areas ------------------------------------------
    @cached_property
    def location_keys(self) -> DataFrame:
        return addr.location_keys(self.t.persons, self.p)

    @cached_property
    def located(self) -> DataFrame:
        return addr.geocode_cascade(self.location_keys, self.t.address_points, self.p)

    def areas(self, located: DataFrame | None = None) -> DataFrame:
        """Area per cleaned key: spatial assignment for located keys, fallback for the rest."""
        located = located if located is not None else self.located
        return sp.area_of_keys(located, self.t.municipalities, self.t.neighborhoods, KEY, self.p)

    def with_area(self, rows: DataFrame, located: DataFrame | None = None) -> DataFrame:
        """``rows`` with the ``area`` of their raw home address; null where it has none."""
        keyed = rows.select("*", *[c.alias(f"_k_{n}") for c, n in zip(addr.normalize_columns(rows, self.p), KEY)])
        areas = self.areas(located).withColumnsRenamed({k: f"_a_{k}" for k in KEY})
        same = reduce(and_, [keyed[f"_k_{k}"].eqNullSafe(areas[f"_a_{k}"]) for k in KEY])
        return keyed.join(areas, same, "left").select(*rows.columns, "area")

    def encounter_areas(self, located: DataFrame | None = None) -> DataFrame:
        excluded, unknown = addr.address_excluded(F.col("street"), self.p), F.lit(self.p.unknown_label)
        area = F.when(excluded, unknown).otherwise(F.coalesce("area", unknown))
        return self.with_area(self.merged_wide, located).select(*co.MERGED_COLUMNS, area.alias("area"))

    def release(self, folder: str) -> DataFrame:
        """Publish the whole study below ``folder``, which must be new; the cohorts are built once.

        ``dashboard`` has every student slot with its patient's encounters and
        home area, and is returned; ``stratum_report`` is made from it and
        ``grade_report`` (CSV) from the merged encounters.
        """
        merged = write_table_and_read(self.encounter_areas(), f"{folder}/merged_encounters")
        write_report_csv(rep.grade_report(merged, self.enrollment, self.p), f"{folder}/grade_report", order_by=["grade_no"])
        frame = co.population_frame(self.slots, self.numbered(merged), merged, self.t.school_types, self.p, keep=["area"])
        dashboard = write_table_and_read(frame, f"{folder}/dashboard")
        write_table(rep.stratum_report(dashboard, self.p), f"{folder}/stratum_report")
        return dashboard


# ---- entry points: one function per job, each (spark, data_dir) -> DataFrame ----


def emergency_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mental-health emergency visits since 2019 of known patients."""
    return Study(spark, data_dir).ed


def inpatient_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient mental-health stays since 2019 (diagnosis or dated unit rule)."""
    return Study(spark, data_dir).inpatient


def linked_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort encounters of matched students, with the student's school."""
    return Study(spark, data_dir).linked.select(
        "encounter_id", "person_id", "admission", "ed", "contact_date", "school"
    )


def merged_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds linked and merged per encounter; written as a table."""
    s = Study(spark, data_dir)
    return write_table_and_read(s.merged, run_folder(spark, "merged_encounters"))


def unlinked_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort encounters lost at linking (no matched student with a school)."""
    s = Study(spark, data_dir)
    ed = co.unlinked(s.ed, s.t.membership).select("encounter_id", "person_id", F.lit("ed").alias("feed"), "contact_date")
    ip = co.unlinked(s.inpatient, s.t.membership).select(
        "encounter_id", "person_id", F.lit("inpatient").alias("feed"), "contact_date"
    )
    return ed.unionByName(ip)


def uncategorized_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis texts of both cohorts that find no category, with row counts."""
    s = Study(spark, data_dir)
    return (
        s.cohorts.where(F.col("category").isNull())
        .groupBy("dx_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, encounters and patients left after each selection step, from the raw feeds to the merged encounters."""
    s = Study(spark, data_dir)
    t = s.t
    reached = attr.reached_by_both(t.visits, t.stays, t.persons, t.demographics, t.membership, t.unit_rules, s.p)
    return attr.attrition(write_table_and_read(reached, run_folder(spark, "steps_reached")))


def case_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters whose place in a cohort depends on whether text is compared by case."""
    s = Study(spark, data_dir)
    t = s.t
    return attr.case_rule_differences(t.visits, t.stays, t.persons, t.demographics, t.unit_rules, s.p)


def thirty_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each mental-health inpatient stay, the patient's first return within 30 days of discharge, if any."""
    s = Study(spark, data_dir)
    starts = ret.cohort_starts(s.t.visits, s.t.stays, s.profile, s.t.unit_rules, s.p)
    return ret.returns_after_discharge(s.t.stays, write_table_and_read(starts, run_folder(spark, "cohort_starts")))


def unit_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit rule: cohort encounters that qualify only through that rule."""
    s = Study(spark, data_dir)
    p = s.p
    stays = s.t.stays.where(F.col("admitted_at") >= zoneless(p.since))
    matched = co.unit_rule_matches(stays, s.t.unit_rules, p).where(
        F.col("_rule_unit").isNotNull() & ~F.coalesce(co.mental_health_dx(F.col("dx_code"), p), F.lit(False))
    )
    in_cohort = matched.join(s.profile.select("person_id"), "person_id", "left_semi")
    hits = in_cohort.groupBy(F.col("_rule_unit").alias("unit")).agg(
        F.count_distinct("encounter_id").alias("encounters")
    )
    return (
        s.t.unit_rules.select("unit")
        .join(hits, "unit", "left")
        .select("unit", F.coalesce("encounters", F.lit(0)).cast("bigint").alias("encounters"))
    )


def recode_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race/ethnicity row with the study's three-group recode."""
    d = Tables(spark, data_dir).demographics
    return d.select("person_id", "ethnicity", "race", co.recode_race(F.col("ethnicity"), F.col("race")).alias("group"))


def demographic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with more than one distinct race/ethnicity row."""
    d = Tables(spark, data_dir).demographics
    g = d.groupBy("person_id").agg(
        F.count_distinct(F.struct("ethnicity", "race")).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.where(F.col("variants") >= 2)


def multi_school_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students matched to two or more schools, with the sorted school list."""
    pairs = co.enrolled_schools(Tables(spark, data_dir).membership)
    g = pairs.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("schools"), F.array_sort(F.collect_list("school")).alias("school_list")
    )
    return g.where(F.col("schools") >= 2)


def school_age_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """School year, age on 1 September and grade of every merged encounter."""
    g = Study(spark, data_dir).graded
    return g.select("encounter_id", "person_id", "contact_date", "school_year", "age", "grade", "grade_no")


def ed_to_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters seen in both feeds after merging."""
    m = Study(spark, data_dir).merged
    return (
        m.where((F.col("admission") == 1) & (F.col("ed") == 1))
        .select("encounter_id", "person_id", "contact_date", "school")
        .distinct()
    )


def repeat_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with two or more distinct encounters, first and last contact."""
    m = Study(spark, data_dir).merged
    g = m.groupBy("person_id").agg(
        F.count_distinct("encounter_id").alias("encounters"),
        F.min("contact_date").alias("first_contact"),
        F.max("contact_date").alias("last_contact"),
    )
    return g.where(F.col("encounters") >= 2)


def encounters_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged encounters and patients per diagnosis category and school year."""
    g = Study(spark, data_dir).graded
    return g.groupBy("category", "school_year").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("admission").cast("bigint").alias("admissions"),
        F.sum("ed").cast("bigint").alias("ed"),
        F.count_distinct("person_id").alias("patients"),
    )


GRADE_REPORT_SCHEMA = (
    "grade string, patients bigint, admissions bigint, ed bigint, encounters bigint, students bigint, "
    "patient_rate double, admission_rate double, encounter_rate double, grade_no int"
)


def grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grade K-12: patients, admissions, ED visits and rates per 1,000 students.

    The report is written as one CSV file (header, nulls as NA, ordered by
    grade) and the written file is what is returned.
    """
    s = Study(spark, data_dir)
    report = rep.grade_report(s.merged, s.enrollment, s.p)
    path = run_folder(spark, "grade_report")
    write_report_csv(report, path, order_by=["grade_no"])
    from pyspark.sql.types import _parse_datatype_string

    return read_report_csv(spark, path, _parse_datatype_string(GRADE_REPORT_SCHEMA))


def grade_report_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade report for every district of the headcount sheet at once."""
    s = Study(spark, data_dir)
    schools = (
        pop.canonicalize_school_names(s.t.headcounts, s.p)
        .join(s.t.headcounts.select("building_irn", "district"), "building_irn")
        .select("district", F.col("short_name").alias("school"))
        .distinct()
    )
    enc = s.merged.join(schools, "school", "inner")
    enrollment = pop.grade_enrollment(s.t.headcounts, by_district=True)
    return rep.grade_report(enc, enrollment, s.p, keys=["district"])


def approx_patients_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct patients per grade (fast dashboard figure)."""
    s = Study(spark, data_dir)
    g = s.graded.where(F.col("grade").isNotNull()).groupBy("grade").agg(
        F.approx_count_distinct("person_id", s.p.distinct_rsd).alias("patients_est"),
        F.count(F.lit(1)).alias("encounters"),
    )
    out = g.join(s.enrollment.select("grade"), "grade", "full")
    out = out.where(grade_number(F.col("grade")) < 14)
    return out.select("grade", F.col("patients_est").cast("bigint"), F.col("encounters").cast("bigint"))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of age at contact per school year."""
    s = Study(spark, data_dir)
    g = s.graded.where(F.col("birth_date").isNotNull() & F.col("contact_date").isNotNull())
    age = F.datediff("contact_date", "birth_date") / F.lit(s.p.days_per_year)
    g = g.withColumn("age_years", age.cast("double"))
    acc = s.p.quantile_accuracy
    return g.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age_years", 0.5, acc).alias("p50"),
        F.percentile_approx("age_years", 0.9, acc).alias("p90"),
    )


def grade_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-district enrollment per grade K-12."""
    return Study(spark, data_dir).enrollment


def building_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headcount sheet as one row per building and grade."""
    return pop.grade_cells(Tables(spark, data_dir).headcounts)


def district_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: buildings, graded enrollment and suppressed cells."""
    return pop.district_catalog(Tables(spark, data_dir).headcounts)


def canonicalize_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official building names with their short school names."""
    return pop.canonicalize_school_names(Tables(spark, data_dir).headcounts)


def unsuppress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric count cells with the study's imputation."""
    u = pop.unsuppress_counts(Tables(spark, data_dir).headcounts)
    return u.select("building_irn", "female", "male", "black", "hispanic", "multi", "grade_other", "total", "other")


def school_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated students by school, race and gender for the study district."""
    return Study(spark, data_dir).strata


def district_slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated students per district, race and gender across the sheet."""
    return pop.district_slot_totals(Tables(spark, data_dir).headcounts)


def student_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student slot of the study district."""
    return Study(spark, data_dir).slots


def assign_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients numbered within their school, race and gender stratum."""
    return Study(spark, data_dir).numbered()


def slot_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered patients who find no student slot, with the reason."""
    s = Study(spark, data_dir)
    return co.slot_overflow(s.numbered(), pop.stratum_sizes(s.strata))


def population_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student slot, seated with a patient where one fits; written as a table."""
    s = Study(spark, data_dir)
    return write_table_and_read(s.frame(materialize=True), run_folder(spark, "population_frame"))


def patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the population frame that belong to a patient encounter."""
    return Study(spark, data_dir).frame(materialize=True).where(F.col("patient_id").isNotNull())


def stratum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shortened school, race and gender: students, patients, encounters, rates."""
    s = Study(spark, data_dir)
    return rep.stratum_report(s.frame(materialize=True), s.p)


def adjusted_rate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient rates of races and genders against each other within the same schools, with 95% intervals."""
    s = Study(spark, data_dir)
    report = rep.stratum_report(s.frame(materialize=True), s.p)
    return adjusted_ratios(write_table_and_read(report, run_folder(spark, "stratum_report")))


def top_strata_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten strata of at least 20 students with the highest encounter rate."""
    s = Study(spark, data_dir)
    return rep.top_by_rate(rep.stratum_report(s.frame(materialize=True), s.p))


def annual_grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school year and grade: patients, encounters and annual rates per 1,000 students."""
    s = Study(spark, data_dir)
    return rep.annual_grade_report(s.merged, s.enrollment, s.p)


def school_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school type: students, patients, encounters and rates from the population frame."""
    s = Study(spark, data_dir)
    return rep.school_type_report(s.frame(materialize=True), s.p)


# ---- addresses ---------------------------------------------------------


def normalize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry address in the geocoder's key form."""
    return addr.normalize_address(Tables(spark, data_dir).persons)


def address_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw addresses of linked encounters, less excluded ones, keyed."""
    return addr.address_dimension(Study(spark, data_dir).linked)


def encounter_address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked encounter with the key of its raw address (null when excluded)."""
    s = Study(spark, data_dir)
    return s.linked.select("encounter_id", "person_id", "school", addr.address_key(s.p).alias("address_id"))


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned registry addresses with the primary source's coordinates."""
    s = Study(spark, data_dir)
    return addr.geocode_lookup(s.location_keys, s.t.address_points, s.p.primary_source)


def geocode_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned registry addresses located through the three geocoding tiers."""
    return Study(spark, data_dir).located


def geocode_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned addresses per geocoding tier (null: never located)."""
    return Study(spark, data_dir).located.groupBy("tier").agg(F.count(F.lit(1)).alias("addresses"))


def repair_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned streets with their spelling repairs."""
    return addr.repair_streets(Tables(spark, data_dir).persons)


def street_repair_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling repairs for street names that no address point has, by the addresses behind each."""
    s = Study(spark, data_dir)
    return addr.street_repair_proposals(s.location_keys, s.t.address_points)


def fallback_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword labels for addresses no geocoding tier located."""
    s = Study(spark, data_dir)
    return addr.fallback_area(s.located, s.p)


# ---- boundaries and areas ----------------------------------------------


def ingest_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """County boundaries of the study year with names and ring checks.

    Rows that fail the ring check are written to a quarantine table.
    """
    b = sp.select_boundaries(Tables(spark, data_dir).municipalities)
    write_table(b.where(~F.col("valid")), run_folder(spark, "boundary_quarantine"))
    return b.drop("parts")


def reproject_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood polygons converted to longitude and latitude."""
    return sp.reproject_neighborhoods(Tables(spark, data_dir).neighborhoods)


def dissolve_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One multipolygon per reporting neighbourhood name, in lon/lat."""
    return sp.dissolve_neighborhoods(Tables(spark, data_dir).neighborhoods)


def municipality_of_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located addresses with the municipality that contains them."""
    s = Study(spark, data_dir)
    pts = s.located.where(F.col("tier").isNotNull())
    return sp.municipality_of_point(pts, s.t.municipalities, KEY, s.p)


def assign_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located addresses with their neighbourhood, municipality or 'Out of district'."""
    s = Study(spark, data_dir)
    pts = s.located.where(F.col("tier").isNotNull())
    return sp.assign_area(pts, s.t.municipalities, s.t.neighborhoods, KEY, s.p)


def encounter_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged encounters with the home area; written as a table."""
    s = Study(spark, data_dir)
    return write_table_and_read(s.encounter_areas(), run_folder(spark, "encounter_areas"))


def address_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw home address of linked encounters with its area, null where it has none."""
    s = Study(spark, data_dir)
    return s.with_area(addr.address_dimension(s.linked, s.p))


def area_patient_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per home area against those its people's ages and genders suggest; everyone in the registry counts."""
    s = Study(spark, data_dir)
    patients = s.cohorts.select("person_id").distinct().withColumn("patient", F.lit(True))
    people = s.with_area(s.t.persons.select("person_id", "gender", "birth_date", *KEY)).join(patients, "person_id", "left")
    unknown = F.lit(s.p.unknown_label)
    area = F.when(addr.address_excluded(F.col("street"), s.p), unknown).otherwise(F.coalesce("area", unknown))
    return ratios_by_area(people.withColumn("area", area))


def study_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard dataset; the run also publishes the grade report and the stratum report."""
    return Study(spark, data_dir).release(run_folder(spark, "study_release"))


def encounters_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged encounters and patients per home area and school year."""
    s = Study(spark, data_dir)
    ea = rep.with_school_grade(s.encounter_areas(), s.p)
    return ea.groupBy("area", "school_year").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("person_id").alias("patients"),
        F.sum("admission").cast("bigint").alias("admissions"),
    )


# ---- the visit feed ----------------------------------------------------


def visits_by_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency volume per site and arrival month over the whole feed."""
    v = Tables(spark, data_dir).visits
    return v.groupBy("site", F.trunc("arrived_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("encounter_id").alias("encounters"),
        F.count_distinct("record_no").alias("patients"),
    )


def approx_distinct_patients_by_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct patients per site and arrival year, exact row counts."""
    v = Tables(spark, data_dir).visits
    return v.groupBy("site", F.year("arrived_at").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("record_no", DEFAULT.distinct_rsd).alias("patients_est"),
    )


def late_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit records loaded more than seven days after the visit ended."""
    v = Tables(spark, data_dir).visits
    end = F.coalesce("discharged_at", "arrived_at")
    lag = F.timestamp_diff("MICROSECOND", end, F.col("loaded_at"))
    day = 86_400_000_000
    return v.where(lag > 7 * day).select(
        "encounter_id", "arrived_at", "loaded_at", F.floor(lag / day).cast("int").alias("lag_days")
    )


def feed_quality_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily row counts, missing fields and unknown patients of the visit feed."""
    t = Tables(spark, data_dir)
    known = t.persons.select("record_no").distinct().withColumn("_known", F.lit(True))
    j = t.visits.join(known, "record_no", "left")

    def nulls(c: str):
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")

    return j.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        nulls("dx_code").alias("null_dx"),
        nulls("disposition").alias("null_disposition"),
        nulls("site").alias("null_site"),
        nulls("room").alias("null_room"),
        nulls("_known").alias("unknown_patient"),
    )


def ingest_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the headcount sheet; write the typed table and the quarantine of bad cells.

    Fails when a building appears twice. Returns the quarantine.
    """
    h = Tables(spark, data_dir).headcounts
    dupes = h.groupBy("building_irn").count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError("headcount sheet lists a building more than once")
    write_table(pop.typed_headcounts(h), run_folder(spark, "typed_headcounts"))
    return write_table_and_read(pop.invalid_cells(h), run_folder(spark, "headcount_quarantine"))
