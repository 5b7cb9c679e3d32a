"""Rates per enrolled students, by grade and by school, race and gender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.config import DEFAULT, StudyParams
from cohortframe.functions.dates import age_on_start, grade_number, grade_of_age, school_year


def rate_per(count: Column, students: Column, scale: float = 1000.0) -> Column:
    """scale * count / students in doubles; null when students is 0 or either is null."""
    return F.try_divide(F.lit(float(scale)) * count.cast("double"), students.cast("double"))


def with_school_grade(encounters: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Adds school_year, age (on the school-year start day), grade and grade_no."""
    sy = school_year(F.col("contact_date"), params.school_year_lo, params.school_year_hi, params.school_year_start)
    out = encounters.withColumn("school_year", sy)
    out = out.withColumn(
        "age", age_on_start(F.col("birth_date"), F.col("school_year"), params.school_year_start, params.days_per_year)
    )
    out = out.withColumn("grade", grade_of_age(F.col("age")))
    return out.withColumn("grade_no", (F.col("age") - 4).cast("int")).withColumn(
        "grade_no", F.when(F.col("grade") == "K", F.lit(1)).otherwise(F.col("grade_no"))
    )


def grade_measures(graded: DataFrame, keys: list[str]) -> DataFrame:
    return graded.where(F.col("grade").isNotNull()).groupBy(*keys, "grade").agg(
        F.count_distinct("person_id").alias("patients"),
        F.sum("admission").cast("bigint").alias("admissions"),
        F.sum("ed").cast("bigint").alias("ed"),
        F.count(F.lit(1)).alias("encounters"),
    )


def grade_report(
    encounters: DataFrame, enrollment: DataFrame, params: StudyParams = DEFAULT, keys: list[str] | None = None
) -> DataFrame:
    """Per grade (and ``keys``): patients, admissions, ED visits, encounters, students and rates.

    Full outer join with enrollment, so a grade without encounters keeps its
    row with null counts; grades past 12 (grade_no >= 14) are dropped.
    """
    keys = keys or []
    measures = grade_measures(with_school_grade(encounters, params), keys)
    joined = measures.join(enrollment, [*keys, "grade"], "full")
    s = F.col("students")
    scale = params.rate_scale
    out = joined.select(
        *keys,
        "grade", "patients", "admissions", "ed", "encounters",
        s.cast("bigint").alias("students"),
        rate_per(F.col("patients"), s, scale).alias("patient_rate"),
        rate_per(F.col("admissions"), s, scale).alias("admission_rate"),
        rate_per(F.col("encounters"), s, scale).alias("encounter_rate"),
        grade_number(F.col("grade")).cast("int").alias("grade_no"),
    )
    return out.where(F.col("grade_no") < 14)


def annual_grade_report(encounters: DataFrame, enrollment: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per school year and grade: counts and rates per 1,000 students of that grade.

    The cumulative report divides several years of encounters by one
    headcount; this one divides each school year's encounters by it, so the
    rates read as annual rates. Only (year, grade) pairs with encounters and an
    enrollment row appear; grades past 12 are dropped.
    """
    m = grade_measures(with_school_grade(encounters, params), ["school_year"])
    j = m.join(enrollment, "grade", "inner")
    s = F.col("students")
    return j.select(
        "school_year", "grade", "patients", "admissions", "ed", "encounters",
        s.cast("bigint").alias("students"),
        rate_per(F.col("patients"), s, params.rate_scale).alias("patient_rate"),
        rate_per(F.col("encounters"), s, params.rate_scale).alias("encounter_rate"),
        grade_number(F.col("grade")).cast("int").alias("grade_no"),
    ).where(F.col("grade_no") < 14)


def school_type_report(frame: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per school type: distinct students, patients and encounters of the frame, and rates."""
    agg = frame.groupBy("school_type").agg(
        F.count_distinct("personal_id").alias("students"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("encounter_id").alias("encounters"),
    )
    return agg.withColumns(
        {
            "patient_rate": rate_per(F.col("patients"), F.col("students"), params.rate_scale),
            "encounter_rate": rate_per(F.col("encounters"), F.col("students"), params.rate_scale),
        }
    )


def stratum_report(frame: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per (school, race, gender): distinct students, patients and encounters, and rates."""
    agg = frame.groupBy("school", "race", "gender").agg(
        F.count_distinct("personal_id").alias("students"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("encounter_id").alias("encounters"),
    )
    return agg.withColumns(
        {
            "patient_rate": rate_per(F.col("patients"), F.col("students"), params.rate_scale),
            "encounter_rate": rate_per(F.col("encounters"), F.col("students"), params.rate_scale),
        }
    )


def top_by_rate(report: DataFrame, k: int = 10, min_students: int = 20) -> DataFrame:
    """The k strata with the highest encounter rate among strata of at least min_students.

    A top-k: each partition keeps its best k, and only those meet for the
    final order; the rank is numbered over the k surviving rows.
    """
    from pyspark.sql import Window

    order = [F.col("encounter_rate").desc(), F.col("school").asc(), F.col("race").asc(), F.col("gender").asc()]
    top = report.where(F.col("students") >= min_students).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "school", "race", "gender", "students", "encounters", "encounter_rate")
