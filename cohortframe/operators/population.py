"""Population denominators from a privacy-suppressed headcount sheet.

The sheet has one row per school building, every count as text: digits,
the suppression token ``< 10``, blanks or junk. These operators type the
cells, impute what the study imputes, estimate race-by-gender cells from the
margins, expand them to one row per student slot and sum enrollment by grade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.config import DEFAULT, StudyParams
from cohortframe.functions.text import apply_edits, digits_only, exact_map, parse_count, parse_decimal
from cohortframe.operators.relational import expand_counts
from cohortframe.sources.tables import COUNT_COLUMNS, GRADE_COLUMNS

SUPPRESSED = "< 10"
GRADE_LABELS = ["K"] + [str(g) for g in range(1, 13)]
RACES = ("Black", "Other", "Hispanic")


def unsuppress_counts(
    headcounts: DataFrame, token: str = SUPPRESSED, fills: tuple[tuple[str, float], ...] = ()
) -> DataFrame:
    """Numbers for the count cells, with the study's imputation.

    The token and any text that is not a plain decimal number become null;
    ``fills`` gives values for null cells of other columns (none by default);
    a null Latino count is imputed as 1 (``hispanic``); ``total`` is female
    plus male and ``other`` is total less Hispanic and Black students.
    """
    fill = dict(fills)
    cols = {
        c: F.coalesce(parse_decimal(c, token), F.lit(float(fill[c]))) if c in fill else parse_decimal(c, token)
        for c in COUNT_COLUMNS
    }
    typed = headcounts.select("building_irn", "district", "school", *[v.alias(k) for k, v in cols.items()])
    return (
        typed.withColumn("hispanic", F.coalesce(F.col("latino"), F.lit(1.0)))
        .withColumn("total", F.col("female") + F.col("male"))
        .withColumn("other", F.col("total") - F.col("hispanic") - F.col("black"))
    )


def short_school_name(school, params: StudyParams = DEFAULT):
    """Official building name to the short name used by matches and school lists."""
    return exact_map(apply_edits(school, params.school_edits), params.school_names)


def canonicalize_school_names(headcounts: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Each building's official name with the short name the other sources use."""
    return headcounts.select(
        "building_irn", "school", short_school_name(F.col("school"), params).alias("short_name")
    )


def allocate_strata(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate race-by-gender cells from the margins of ``unsuppress_counts`` output.

    p = male / total; for each race r the male cell is r * p and the female
    cell r - r * p, in doubles and in that order, then rounded up. Any null
    input (or a zero total) gives null students. Six rows per input row.
    """
    p = F.try_divide(F.col("male"), F.col("total"))
    cells = []
    for race, col in zip(RACES, ("black", "other", "hispanic")):
        r = F.col(col)
        male = r * p
        female = r - r * p
        cells.append(F.struct(F.lit(race).alias("race"), F.lit("Male").alias("gender"), male.alias("v")))
        cells.append(F.struct(F.lit(race).alias("race"), F.lit("Female").alias("gender"), female.alias("v")))
    return counts.select(*keys, F.explode(F.array(*cells)).alias("_c")).select(
        *keys,
        F.col("_c.race").alias("race"),
        F.col("_c.gender").alias("gender"),
        F.ceil(F.col("_c.v")).cast("bigint").alias("students"),
    )


def school_strata(headcounts: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Estimated students by school (short name), race and gender for the study district."""
    district = headcounts.where(F.col("district") == params.district)
    counts = unsuppress_counts(district, fills=params.count_fills).withColumn(
        "school", short_school_name(F.col("school"), params)
    )
    return allocate_strata(counts, ["school"])


def stratum_sizes(strata: DataFrame) -> DataFrame:
    """Slots per (school, race, gender), without expanding them.

    Buildings that share a short name add up. A null or negative estimate
    fails the job rather than silently dropping students.
    """
    n = F.col("students")
    unusable = F.concat(F.lit("stratum without a usable student estimate: "), F.concat_ws("|", "school", "race", "gender"))
    checked = strata.withColumn("students", F.when(n.isNull() | (n < 0), F.raise_error(unusable)).otherwise(n))
    return checked.groupBy("school", "race", "gender").agg(F.sum("students").alias("slots"))


def student_slots(strata: DataFrame, params: StudyParams = DEFAULT, partitions: int | None = None) -> DataFrame:
    """One row per student slot, numbered 1..n within (school, race, gender)."""
    return expand_counts(stratum_sizes(strata), "slots", "student_id", params.roster_chunk, partitions)


def grade_cells(headcounts: DataFrame) -> DataFrame:
    """One row per building and grade K-12: numeric count (digits only) and suppressed flag."""
    cells = [
        F.struct(F.lit(label).alias("grade"), F.col(c).alias("raw"))
        for label, c in zip(GRADE_LABELS, GRADE_COLUMNS)
    ]
    return headcounts.select("building_irn", "district", F.explode(F.array(*cells)).alias("_c")).select(
        "building_irn",
        "district",
        F.col("_c.grade").alias("grade"),
        parse_count(F.col("_c.raw")).alias("students"),
        (F.col("_c.raw") == F.lit(SUPPRESSED)).alias("suppressed"),
    )


def grade_enrollment(headcounts: DataFrame, by_district: bool = False, district: str | None = None) -> DataFrame:
    """Enrollment per grade K-12; cells that are not plain numbers count as 0.

    With ``district`` the sheet is first restricted to that district; with
    ``by_district`` the sums are per district. Every grade gets a row.
    """
    rows = headcounts if district is None else headcounts.where(F.col("district") == district)
    sums = [
        F.coalesce(F.sum(F.coalesce(parse_count(c), F.lit(0))), F.lit(0)).alias(label)
        for label, c in zip(GRADE_LABELS, GRADE_COLUMNS)
    ]
    keys = ["district"] if by_district else []
    totals = rows.groupBy(*keys).agg(*sums)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(g).alias("grade"), F.col(g).cast("bigint").alias("students")) for g in GRADE_LABELS])
    )
    return totals.select(*keys, stacked.alias("_g")).select(*keys, "_g.grade", "_g.students")


def district_catalog(headcounts: DataFrame) -> DataFrame:
    """Per district: buildings, total graded enrollment and suppressed cells."""
    graded = sum((F.coalesce(parse_count(c), F.lit(0)) for c in GRADE_COLUMNS), F.lit(0))
    suppressed = sum(
        (F.when(F.col(c) == F.lit(SUPPRESSED), 1).otherwise(0) for c in COUNT_COLUMNS), F.lit(0)
    )
    return headcounts.groupBy("district").agg(
        F.count_distinct("building_irn").alias("buildings"),
        F.sum(graded).cast("bigint").alias("students"),
        F.sum(suppressed).cast("bigint").alias("suppressed_cells"),
    )


def district_slot_totals(headcounts: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Estimated students per district, race and gender over the whole sheet.

    Buildings whose estimate is null are left out of the sum and counted.
    """
    cells = allocate_strata(unsuppress_counts(headcounts, fills=params.count_fills), ["district", "building_irn"])
    return cells.groupBy("district", "race", "gender").agg(
        F.sum("students").cast("bigint").alias("students"),
        F.count_distinct(F.when(F.col("students").isNull(), F.col("building_irn"))).alias("unknown_buildings"),
    )


def invalid_cells(headcounts: DataFrame, token: str = SUPPRESSED) -> DataFrame:
    """Count cells that are neither null, the token, nor digits: the quarantine."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COUNT_COLUMNS])
    )
    return (
        headcounts.select("building_irn", cells.alias("_c"))
        .select("building_irn", "_c.column_name", "_c.value")
        .where(F.col("value").isNotNull() & (F.col("value") != token) & ~digits_only("value"))
    )


def typed_headcounts(headcounts: DataFrame, token: str = SUPPRESSED) -> DataFrame:
    """Headcounts with every count as bigint (token and junk null) and a suppressed flag per cell."""
    typed = [parse_count(c).alias(c) for c in COUNT_COLUMNS]
    flags = [(F.col(c) == F.lit(token)).alias(f"{c}_suppressed") for c in COUNT_COLUMNS]
    return headcounts.select("building_irn", "district_irn", "district", "school", *typed, *flags)
