"""Patients per area against expected ones, on people made up for the tests and on the study's tables."""

import os
from datetime import date
from math import exp, factorial

import pytest

from cohortframe.operators.standardized import area_patient_ratios, poisson_limits
from cohortframe.plans import study


@pytest.mark.parametrize("count", [0, 1, 2, 7, 30, 90])
def test_limits_have_their_probability(count):
    low, high = poisson_limits(count)

    def at_most(k, mean):
        return sum(exp(-mean) * mean**i / factorial(i) for i in range(k + 1))

    assert at_most(count, high) == pytest.approx(0.025, rel=1e-9)
    assert low == 0 if count == 0 else 1 - at_most(count - 1, low) == pytest.approx(0.025, rel=1e-9)


def test_limits_of_large_counts():
    low, high = poisson_limits(1_000_000)
    assert (low, high) == pytest.approx((1_000_000 - 1958.7, 1_000_000 + 1961.4), abs=3)


def test_expected_patients(spark):
    rows = [
        ("A", "F", date(2010, 1, 1), True), ("A", "F", date(2010, 12, 31), None), ("B", "F", date(2010, 5, 5), None), ("B", "F", date(2010, 5, 5), True),
        ("B", None, None, True), ("C", "M", date(2010, 1, 1), None), ("B", "F", date(2011, 1, 1), None),
    ]
    found = {r.area: r for r in area_patient_ratios(spark.createDataFrame(rows, "area string, gender string, birth_date date, patient boolean")).collect()}
    assert {a: (r.persons, r.patients, r.expected, r.ratio) for a, r in found.items()} == {"A": (2, 1, 1.0, 1.0), "B": (4, 2, 2.0, 1.0), "C": (1, 0, 0.0, None)}
    assert found["B"].low == pytest.approx(0.2422 / 2, abs=1e-4) and found["B"].high == pytest.approx(7.2247 / 2, abs=1e-4)
    assert found["C"].low is None and found["C"].high is None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_everyone_is_in_one_area(spark, tables):
    folder = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    rows = study.area_patient_ratios(spark, folder).collect()
    assert sum(r.persons for r in rows) == spark.read.parquet(f"{folder}/persons.parquet").count()
    assert len({r.area for r in rows}) == len(rows) and None not in {r.area for r in rows}
    assert sum(r.expected for r in rows) == pytest.approx(sum(r.patients for r in rows)) and any(r.patients for r in rows)
