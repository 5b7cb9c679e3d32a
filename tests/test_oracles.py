"""Each relational job against its reference SQL, run by DuckDB over the same tables."""

import pytest
from frames import assert_same_rows, duck, rows_of_spark, rows_of_sql

from cohortframe.plans import study
from cohortframe.plans import study_sql as q

CASES = [
    ("emergency_cohort", q.EMERGENCY_COHORT_SQL),
    ("inpatient_cohort", q.INPATIENT_COHORT_SQL),
    ("linked_encounters", q.LINKED_ENCOUNTERS_SQL),
    ("merged_encounters", q.MERGED_ENCOUNTERS_SQL),
    ("school_age_grade", q.SCHOOL_AGE_GRADE_SQL),
    ("grade_enrollment", q.GRADE_ENROLLMENT_SQL),
    ("grade_report", q.GRADE_REPORT_SQL),
    ("unlinked_encounters", q.UNLINKED_ENCOUNTERS_SQL),
    ("uncategorized_codes", q.UNCATEGORIZED_CODES_SQL),
    ("unit_rule_hits", q.UNIT_RULE_HITS_SQL),
    ("ed_to_admission", q.ED_TO_ADMISSION_SQL),
    ("repeat_patients", q.REPEAT_PATIENTS_SQL),
    ("encounters_by_category", q.ENCOUNTERS_BY_CATEGORY_SQL),
    ("recode_race", q.RECODE_RACE_SQL),
    ("demographic_conflicts", q.DEMOGRAPHIC_CONFLICTS_SQL),
    ("multi_school_students", q.MULTI_SCHOOL_STUDENTS_SQL),
    ("building_grades", q.BUILDING_GRADES_SQL),
    ("district_catalog", q.DISTRICT_CATALOG_SQL),
    ("canonicalize_school_names", q.CANONICALIZE_SCHOOL_NAMES_SQL),
    ("unsuppress_counts", q.UNSUPPRESS_COUNTS_SQL),
    ("school_strata", q.SCHOOL_STRATA_SQL),
    ("district_slot_totals", q.DISTRICT_SLOT_TOTALS_SQL),
    ("student_slots", q.STUDENT_SLOTS_SQL),
    ("assign_slots", q.ASSIGN_SLOTS_SQL),
    ("slot_overflow", q.SLOT_OVERFLOW_SQL),
    ("population_frame", q.POPULATION_FRAME_SQL),
    ("patient_rows", q.PATIENT_ROWS_SQL),
    ("stratum_report", q.STRATUM_REPORT_SQL),
    ("top_strata_by_rate", q.TOP_STRATA_BY_RATE_SQL),
    ("grade_report_by_district", q.GRADE_REPORT_BY_DISTRICT_SQL),
    ("annual_grade_report", q.ANNUAL_GRADE_REPORT_SQL),
    ("school_type_report", q.SCHOOL_TYPE_REPORT_SQL),
    ("visits_by_site_month", q.VISITS_BY_SITE_MONTH_SQL),
    ("late_visits", q.LATE_VISITS_SQL),
    ("feed_quality_by_load_day", q.FEED_QUALITY_BY_LOAD_DAY_SQL),
    ("ingest_headcounts", q.INGEST_HEADCOUNTS_SQL),
    ("normalize_address", q.NORMALIZE_ADDRESS_SQL),
    ("geocode_lookup", q.GEOCODE_LOOKUP_SQL),
    ("geocode_cascade", q.GEOCODE_CASCADE_SQL),
    ("geocode_tier_summary", q.GEOCODE_TIER_SUMMARY_SQL),
    ("repair_address", q.REPAIR_ADDRESS_SQL),
    ("fallback_area", q.FALLBACK_AREA_SQL),
    ("address_dimension", q.ADDRESS_DIMENSION_SQL),
    ("ingest_boundaries", q.INGEST_BOUNDARIES_SQL),
    ("municipality_of_point", q.MUNICIPALITY_OF_POINT_SQL),
    ("reproject_neighborhoods", q.REPROJECT_NEIGHBORHOODS_SQL),
    ("assign_area", q.ASSIGN_AREA_SQL),
    ("encounter_areas", q.ENCOUNTER_AREAS_SQL),
    ("encounters_by_area_year", q.ENCOUNTERS_BY_AREA_YEAR_SQL),
    ("cohort_attrition", q.COHORT_ATTRITION_SQL),
    ("case_rule_differences", q.CASE_RULE_DIFFERENCES_SQL),
    ("thirty_day_returns", q.THIRTY_DAY_RETURNS_SQL),
    ("address_areas", q.ADDRESS_AREAS_SQL),
    ("street_repair_proposals", q.STREET_REPAIR_PROPOSALS_SQL),
]

COLUMNS = {
    "address_dimension": ["street", "city", "state", "postal"],
    "address_areas": ["street", "city", "state", "postal", "area"],
}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, folder):
    import os

    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    df = getattr(study, name)(spark, data_dir)
    cols = COLUMNS.get(name, df.columns)
    assert_same_rows(rows_of_spark(df, cols), rows_of_sql(duck(data_dir), sql, cols))
