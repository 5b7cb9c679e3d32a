"""Approximate jobs against the exact answers, within their stated error bounds."""

import math

from pyspark.sql import functions as F

from cohortframe.plans import study
from cohortframe.sources.tables import read_table


def test_patients_by_grade_within_five_percent(spark, sf001):
    exact = {r.grade: r for r in study.grade_report(spark, sf001).collect()}
    approx = {r.grade: r for r in study.approx_patients_by_grade(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for g, e in exact.items():
        a = approx[g]
        assert a.encounters == e.encounters
        if e.patients is None:
            assert a.patients_est is None
        else:
            assert abs(a.patients_est - e.patients) <= 0.05 * e.patients


def test_site_year_patients_within_three_percent(spark, sf001):
    v = read_table(spark, sf001, "visits")
    exact = {
        (r.site, r.year): r
        for r in v.groupBy("site", F.year("arrived_at").alias("year"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("record_no").alias("d"))
        .collect()
    }
    got = study.approx_distinct_patients_by_site_year(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.site, r.year)]
        assert r.rows == e.rows and abs(r.patients_est - e.d) <= 0.03 * e.d


def test_age_quantiles_rank_within_one_percent(spark, sf001):
    graded = study.school_age_grade(spark, sf001).select("encounter_id", "school_year")
    merged = study.merged_encounters(spark, sf001)
    ages = (
        merged.where(F.col("birth_date").isNotNull() & F.col("contact_date").isNotNull())
        .select(
            "contact_date",
            (F.datediff("contact_date", "birth_date") / F.lit(365.25)).alias("age"),
            F.when(F.col("contact_date") >= "2023-09-01", 2023)
            .when(F.col("contact_date") >= "2022-09-01", 2022)
            .when(F.col("contact_date") >= "2021-09-01", 2021)
            .when(F.col("contact_date") >= "2020-09-01", 2020)
            .when(F.col("contact_date") >= "2019-09-01", 2019)
            .otherwise(2018)
            .alias("school_year"),
        )
    )
    by_year = {}
    for r in ages.collect():
        by_year.setdefault(r.school_year, []).append(r.age)
    assert graded.count() >= sum(len(v) for v in by_year.values())
    for r in study.approx_age_quantiles(spark, sf001).collect():
        vals = sorted(by_year[r.school_year])
        n = len(vals)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
