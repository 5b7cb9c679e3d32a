"""Patient rates of races and genders, compared within the same schools.

Model: the patients of a stratum are Poisson distributed with mean
``students * school factor * race factor * gender factor``. Whatever the other
factors are, a school's own factor makes its fitted and observed patients equal.
Put in, it leaves each school's patients divided among its strata, and a
likelihood of the race and gender factors alone, with the same maximum and the
same standard errors. So however many schools there are, only a few numbers are
left to fit: each step of Newton's method sums the schools' gradients and
information in Spark and solves a small system of equations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base level of each factor.
BASES = {"race": "Other", "gender": "Male"}
#: Standard errors on both sides of a 95% interval.
INTERVAL = 1.96
#: Patients by which fitted and observed totals may differ.
EXACT = 1e-9
#: Information (in patients) below which the data say nothing about a direction, or push it to infinity.
NO_INFORMATION = 1e-7
MOST_STEPS = 100


@dataclass
class Fit:
    """Log factors of ``levels``, with the information matrix at the maximum."""

    levels: list[tuple[str, str]]
    logs: np.ndarray
    information: np.ndarray

    def log_ratio(self, one: tuple[str, str], base: tuple[str, str]) -> tuple[float, float] | None:
        """Log of the ratio of two factors and its standard error; None if the data give none."""
        if one not in self.levels or base not in self.levels:
            return None
        contrast = np.array([(level == one) - (level == base) for level in self.levels], float)
        values, axes = np.linalg.eigh(self.information)
        parts, known = axes.T @ contrast, values > NO_INFORMATION
        if np.abs(parts[~known]).max(initial=0) > 1e-6:
            return None
        return float(contrast @ self.logs), float(np.sqrt((parts[known] ** 2 / values[known]).sum()))


def by_school(report: DataFrame, cells: list[tuple[str, str]]) -> DataFrame:
    """One row for each school with patients: ``students`` and ``patients`` of each (race, gender) in ``cells``."""

    def of_cells(count: str):
        sums = [F.sum(F.when(F.col("race").eqNullSafe(F.lit(race)) & F.col("gender").eqNullSafe(F.lit(gender)), F.col(count))) for race, gender in cells]
        return F.array(*[F.coalesce(s.cast("double"), F.lit(0.0)) for s in sums]).alias(count)

    rows = report.groupBy("school").agg(of_cells("students"), of_cells("patients"))
    return rows.where(F.exists("patients", lambda n: n > 0))


def sums_at(schools: DataFrame, design: np.ndarray, logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood, its gradient and the information over all ``schools`` at the given log factors."""
    factors = np.exp(design @ logs)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            students, patients = (c.flatten().to_numpy().reshape(batch.num_rows, -1) for c in batch.columns)
            expected = students * factors
            shares = expected / expected.sum(axis=1, keepdims=True)
            fitted = shares * patients.sum(axis=1, keepdims=True)
            likelihood = (patients * np.log(np.where(patients > 0, shares, 1))).sum()
            means = shares @ design
            information = design.T @ (fitted.sum(axis=0)[:, None] * design) - (means * patients.sum(axis=1, keepdims=True)).T @ means
            total = total + np.concatenate([[likelihood], (patients - fitted).sum(axis=0) @ design, information.ravel()])
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [total]})

    parts = schools.select("students", "patients").mapInArrow(add, "part array<double>")
    rows = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    sums, k = np.array([r.value for r in sorted(rows)]), len(logs)
    return sums[0], sums[1 : k + 1], sums[k + 1 :].reshape(k, k)


def fitted(schools: DataFrame, cells: list[tuple[str, str]], levels: list[tuple[str, str]]) -> Fit:
    """Maximum-likelihood factors of ``levels`` over ``schools`` (see :func:`by_school`)."""
    design = np.array([[(factor == "race" and name == race) or (factor == "gender" and name == gender) for factor, name in levels] for race, gender in cells], float)
    logs = np.zeros(len(levels))
    likelihood, gradient, information = sums_at(schools, design, logs)
    for _ in range(MOST_STEPS):
        if np.abs(gradient).max() <= EXACT:
            return Fit(levels, logs, information)
        # All factors of one kind times a constant change nothing; the pseudoinverse leaves such directions alone.
        step = np.linalg.pinv(information, rcond=1e-13, hermitian=True) @ gradient
        step *= min(1, 3 / np.abs(step).max())
        new = sums_at(schools, design, logs + step)
        while new[0] < likelihood - 1e-9 * abs(likelihood) and np.abs(step).max() > 1e-9:
            step /= 2
            new = sums_at(schools, design, logs + step)
        logs, (likelihood, gradient, information) = logs + step, new
    raise RuntimeError(f"no maximum after {MOST_STEPS} steps; totals still differ by {np.abs(gradient).max()} patients")


def adjusted_rate_ratios(report: DataFrame) -> DataFrame:
    """One row for each race and gender of ``report``: its rate against the base level's, adjusted for school.

    ``report`` has one row for each ``school``, ``race`` and ``gender`` with
    ``students`` and ``patients``, and should be a written table, as it is read
    in every step. ``low`` and ``high`` bound the ratio with 95% confidence;
    they are null for the base levels. A ratio is null where the data give no
    single finite, positive one: for a level without patients, or one that
    never shares a school with others.
    """
    totals = []
    for factor in BASES:  # a few levels each
        rows = report.groupBy(F.col(factor).alias("level")).agg(F.sum("students").cast("long").alias("students"), F.sum("patients").cast("long").alias("patients"))
        totals += [(factor, *r) for r in rows.collect()]
    # The factor of a level without patients is 0, which settles its strata.
    levels = [(factor, level) for factor, level, _, patients in totals if patients]
    cells = [(race, gender) for f, race in levels if f == "race" for g, gender in levels if g == "gender"]
    fit = fitted(by_school(report, cells), cells, levels) if cells else Fit([], np.zeros(0), np.zeros((0, 0)))
    result = []
    for factor, level, students, patients in totals:
        found = fit.log_ratio((factor, level), (factor, BASES[factor]))
        ratio = low = high = None
        if found:
            log, error = found
            ratio = float(np.exp(log))
            if level != BASES[factor]:
                low, high = float(np.exp(log - INTERVAL * error)), float(np.exp(log + INTERVAL * error))
        result.append((factor, level, students, patients, ratio, low, high))
    schema = "factor string, level string, students long, patients long, rate_ratio double, low double, high double"
    return report.sparkSession.createDataFrame(result, schema)
