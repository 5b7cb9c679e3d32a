"""Observed against expected patients per area, standardised by gender and birth year."""

from __future__ import annotations

from collections.abc import Callable
from math import exp, lgamma, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Probability beyond each of the two limits.
BEYOND = 0.025


def poisson_tail(count: int, mean: float, upper: bool) -> float:
    """Probability of ``count`` or more events (``upper``), or of ``count`` or fewer, at a mean on the other side of ``count``.

    The terms of either sum fall from ``count`` on, and vanish within some
    dozen standard deviations.
    """
    if mean <= 0:
        return float(not upper or count == 0)
    steps = np.arange(1, int(12 * sqrt(count + 1)) + 60)
    factors = mean / (count + steps) if upper else np.maximum(count - steps + 1, 0) / mean
    return exp(count * log(mean) - mean - lgamma(count + 1)) * (1 + float(np.cumprod(factors).sum()))


def mean_where(reached: Callable[[float], bool], low: float, high: float) -> float:
    """The mean between ``low`` and ``high`` from which on ``reached`` is true, by bisection."""
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return (low + high) / 2


def poisson_limits(count: int) -> tuple[float, float]:
    """Exact limits of the mean of a Poisson distribution that gave ``count``."""
    low = mean_where(lambda m: poisson_tail(count, m, True) >= BEYOND, 0, count) if count else 0.0
    return low, mean_where(lambda m: poisson_tail(count, m, False) <= BEYOND, count, count + 10 * sqrt(count + 1) + 10)


@F.pandas_udf(T.StructType().add("low", "double").add("high", "double"))
def limits(counts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([poisson_limits(int(c)) for c in counts], columns=["low", "high"])


def area_patient_ratios(people: DataFrame) -> DataFrame:
    """Per ``area`` its people and patients, the patients expected, and their ratio with 95% limits.

    ``people`` has one row per person: ``area``, ``gender``, ``birth_date`` and
    ``patient`` (boolean). Expected is what an area would have if each of its
    people were a patient as often as all people of that gender and birth year;
    unknown genders and years are groups of their own. Where nobody is expected,
    ratio and limits are null.
    """
    by = ["gender", "birth_year"]
    counts = people.groupBy("area", "gender", F.year("birth_date").alias("birth_year"))
    counts = counts.agg(F.count("*").alias("persons"), F.count_if("patient").alias("patients"))
    alike = Window.partitionBy(*by)  # one row per area
    share = F.sum("patients").over(alike) / F.sum("persons").over(alike)
    areas = counts.withColumn("expected", F.col("persons") * share).groupBy("area")
    areas = areas.agg(*[F.sum(c).alias(c) for c in ("persons", "patients", "expected")]).withColumn("limits", limits("patients"))
    ratios = {"ratio": F.col("patients"), "low": F.col("limits.low"), "high": F.col("limits.high")}
    return areas.select("area", "persons", "patients", "expected", *[F.try_divide(c, F.col("expected")).alias(n) for n, c in ratios.items()])
