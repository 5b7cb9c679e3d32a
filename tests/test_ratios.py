"""Adjusted rate ratios against a fit that has a factor for every school, on counts made up for the tests."""

import numpy as np
import pytest

from cohortframe.operators.ratios import adjusted_rate_ratios

SCHEMA = "school string, race string, gender string, students long, patients long"


def full_fit(rows):
    """Poisson regression with a factor for each school, race and gender, by Newton's method: log ratios and standard errors."""
    schools = sorted({r[0] for r in rows if sum(q[4] for q in rows if q[0] == r[0])})
    rows = [r for r in rows if r[0] in schools]
    levels = [(1, v) for v in sorted({r[1] for r in rows} - {"Other"})] + [(2, v) for v in sorted({r[2] for r in rows} - {"Male"})]
    x = np.array([[r[0] == s for s in schools] + [r[c] == v for c, v in levels] for r in rows], float)
    n, y = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    beta = np.r_[np.full(len(schools), np.log(y.sum() / n.sum())), np.zeros(len(levels))]
    for _ in range(60):
        mean = n * np.exp(x @ beta)
        beta = beta + np.linalg.solve(x.T @ (mean[:, None] * x), x.T @ (y - mean))
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (mean[:, None] * x))))
    return {v: (b, e) for (_, v), b, e in zip(levels, beta[len(schools) :], errors[len(schools) :])}


def made_up(seed=2, schools=30):
    """Invented counts: large and small schools, some without patients, some without all strata."""
    draw, rows = np.random.default_rng(seed), []
    for school in range(schools):
        for race, factor in (("Black", 1.5), ("Hispanic", 0.7), ("Other", 1)):
            for gender, of_gender in (("Female", 1.3), ("Male", 1)):
                students = int(draw.integers(0, 400))
                if students and draw.random() < 0.9:
                    rate = 0.0 if school % 7 == 0 else 0.02 * factor * of_gender * draw.uniform(0.5, 2)
                    rows.append((f"s{school}", race, gender, students, int(draw.poisson(students * rate))))
    return rows


def ratios(spark, rows):
    return {(r.factor, r.level): r for r in adjusted_rate_ratios(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_like_a_fit_with_all_schools(spark):
    rows = made_up()
    found, expected = ratios(spark, rows), full_fit(rows)
    assert {k[1] for k in found} == {"Black", "Hispanic", "Other", "Female", "Male"}
    for (factor, level), r in found.items():
        at = 1 if factor == "race" else 2
        assert (r.students, r.patients) == tuple(sum(q[c] for q in rows if q[at] == level) for c in (3, 4))
        if level in expected:
            log, error = expected[level]
            assert [r.rate_ratio, r.low, r.high] == pytest.approx(np.exp([log, log - 1.96 * error, log + 1.96 * error]), rel=1e-6)
        else:
            assert (r.rate_ratio, r.low, r.high) == (1.0, None, None)


def test_levels_without_a_ratio(spark):
    rows = made_up() + [("s1", "None ill", "Male", 50, 0), ("apart", "Alone", "Male", 50, 5), ("apart", "Alone", "Female", 50, 9)]
    found, before = ratios(spark, rows), ratios(spark, made_up())
    for level in ("None ill", "Alone"):
        assert tuple(found["race", level][4:]) == (None, None, None)
    assert found["race", "Black"].rate_ratio == pytest.approx(before["race", "Black"].rate_ratio, rel=0.05)
    assert found["race", "Other"].rate_ratio == 1


def test_ratio_that_grows_without_limit(spark):
    """Black patients only where there are no others, and the reverse in the other school."""
    rows = [("a", "Black", "Male", 10, 4), ("a", "Other", "Male", 10, 0), ("b", "Other", "Male", 10, 3), ("b", "Hispanic", "Male", 10, 3)]
    found = ratios(spark, rows)
    assert found["race", "Black"].rate_ratio is None
    assert found["race", "Hispanic"].rate_ratio == pytest.approx(1)
    assert found["race", "Hispanic"].low == pytest.approx(np.exp(-1.96 * np.sqrt(2 / 3)))


def test_without_base_or_patients(spark):
    rows = [("a", "Black", "Male", 10, 4), ("a", "Other", "Male", 10, 0), ("a", "Hispanic", "Female", 10, 2)]
    assert [r.rate_ratio for r in ratios(spark, rows).values() if r.factor == "race"] == [None] * 3
    assert all(r.rate_ratio is None for r in ratios(spark, [(*r[:4], 0) for r in rows]).values())
    assert ratios(spark, []) == {}
