"""School-calendar expressions: school year, age on the start day, grade."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def zoneless(moment: dt.datetime) -> Column:
    """A literal timestamp without time zone, so that a comparison does not depend on the session's zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def school_year(
    contact_date: Column, lo: int = 2018, hi: int = 2023, start: tuple[int, int] = (9, 1)
) -> Column:
    """Year of the latest school-year start on or before the date, clamped to [lo, hi].

    A null date gives ``lo``, as the study's fall-through rule does.
    """
    month, day = start
    d = contact_date
    before_start = (F.month(d) < month) | ((F.month(d) == month) & (F.dayofmonth(d) < day))
    y = F.year(d) - F.when(before_start, 1).otherwise(0)
    return F.coalesce(F.least(F.lit(hi), F.greatest(F.lit(lo), y)), F.lit(lo)).cast("int")


def age_on_start(
    birth_date: Column,
    year: Column,
    start: tuple[int, int] = (9, 1),
    days_per_year: float = 365.25,
) -> Column:
    """Whole years from birth to the start day of ``year``: floor(days / days_per_year)."""
    month, day = start
    start_day = F.make_date(year, F.lit(month), F.lit(day))
    return F.floor(F.datediff(start_day, birth_date) / F.lit(days_per_year)).cast("int")


def grade_of_age(age: Column, first_grade_age: int = 6) -> Column:
    """'K' below the first-grade age, else the grade number as text; null stays null."""
    return F.when(age < first_grade_age, F.lit("K")).otherwise(
        (age - (first_grade_age - 1)).cast("string")
    )


def grade_number(grade: Column) -> Column:
    """Sort key of a grade label: 1 for 'K', else the grade plus one."""
    return F.when(grade == "K", F.lit(1)).otherwise(grade.try_cast("int") + 1)
