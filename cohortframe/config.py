"""Study parameters.

Every literal the study depends on (district, cut-over dates, diagnosis code
prefixes, exclusion patterns, rename lists, spelling repairs, keyword rules,
boundary selection and the projection of the neighbourhood layer) lives here
as a parameter, so that the same operators serve another district or year.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Projection:
    """Lambert conformal conic with two standard parallels (angles in degrees)."""

    semi_major: float
    inverse_flattening: float
    parallel_1: float
    parallel_2: float
    origin_lat: float
    origin_lon: float
    false_easting: float = 0.0
    false_northing: float = 0.0


# Projection of the neighbourhood layer: GRS 1980 ellipsoid, standard parallels
# 40 and 43 N, origin 39.5 N 96.5 W, false easting 500000 m, false northing 0.
NEIGHBORHOOD_PROJECTION = Projection(
    semi_major=6378137.0,
    inverse_flattening=298.257222101,
    parallel_1=40.0,
    parallel_2=43.0,
    origin_lat=39.5,
    origin_lon=-96.5,
    false_easting=500000.0,
    false_northing=0.0,
)


@dataclass(frozen=True)
class StudyParams:
    # District whose schools form the denominator (exact text of the sheet).
    district: str = "Riverton City Schools"
    # First encounter time counted by both cohorts.
    since: dt.datetime = dt.datetime(2019, 1, 1)
    # Diagnosis code prefixes that make an encounter a mental-health encounter.
    dx_prefixes: tuple[str, ...] = ("F", "R45")
    # Emergency visits: disposition substrings and exact values that drop a visit.
    ed_disposition_contains: tuple[str, ...] = ("LWBS",)
    ed_disposition_equals: tuple[str, ...] = ("ED Dismiss - Never Arrived",)
    # Emergency visits: site substrings (urgent-care sites) that drop a visit.
    ed_site_contains: tuple[str, ...] = ("URGENT",)
    # Emergency visits: room substrings that drop a visit.
    ed_room_contains: tuple[str, ...] = ("URG", "MAS", "UC", "AND", "GRN")
    # Whether the cohorts' conditions on text tell A-Z from a-z.
    match_case: bool = True
    # Raw street prefix of the shared shelter address, left out of geocoding.
    shelter_prefix: str = "222 "
    # School year starts on this month and day; years are clamped to [lo, hi].
    school_year_start: tuple[int, int] = (9, 1)
    school_year_lo: int = 2018
    school_year_hi: int = 2023
    days_per_year: float = 365.25
    # Rates are per this many students.
    rate_scale: float = 1000.0
    # Fills for suppressed or unreadable headcount margins, by column. Latino is
    # always filled with 1; other margins stay null (and fail the roster) unless
    # a fill is given here, e.g. (("black", 0.0),).
    count_fills: tuple[tuple[str, float], ...] = ()
    # School names: first-match replacements then an exact map (official to short).
    school_edits: tuple[tuple[str, str], ...] = (("High School", "HS"), (".", ""))
    school_names: tuple[tuple[str, str], ...] = (
        ("Harlow Park Fundamental Academy of Languages", "Harlow Park Academy"),
        ("Tamsin Hill-Ferncliff School", "Tamsin Ferncliff School"),
        ("Riverton Center for Gifted and Exceptional Students", "Riverton Gifted Center"),
        ("Academy for Multilingual Immersion and World Studies", "AMWS School"),
    )
    # Report labels: first ' School', then first ' HS' are removed.
    report_label_removals: tuple[str, ...] = (" School", " HS")
    # Address cleaning: street is cut before the first of each marker in turn.
    unit_markers: tuple[str, ...] = ("Apt ", "#", "Unit ", "Fl ")
    # Geocoder sources: primary, then the default source (also used after repairs).
    primary_source: str = "census"
    default_source: str = "osm"
    # Ordered street spelling repairs, each replacing the first occurrence.
    street_repairs: tuple[tuple[str, str], ...] = (
        ("Quary", "Quarry"),
        ("Ketle", "Kettle"),
        ("Saltwroks", "Saltworks"),
        ("Lanturn", "Lantern"),
        ("Cannal", "Canal"),
        ("Blluf", "Bluff"),
        ("Old Fery", "Old Ferry"),
        ("Mil Run", "Mill Run"),
    )
    # Unlocated addresses: street keywords that name an area, in order.
    fallback_keywords: tuple[tuple[str, str], ...] = (
        ("Kettle", "Kettle Point"),
        ("Lantern", "Lantern Square"),
        ("Saltworks", "Saltmarsh"),
    )
    # Unlocated addresses: street keywords that mean outside the district.
    fallback_outside: tuple[str, ...] = ("Bluff", "Canal", "Old Ferry", "Mill Run")
    core_city: str = "Riverton"
    outside_label: str = "Out of district"
    unknown_label: str = "Unknown"
    # Municipal boundary layer selection and name clean-up (first-match removals).
    boundary_state: str = "NE"
    boundary_county: str = "Larkin"
    boundary_year: int = 2021
    municipality_removals: tuple[str, ...] = (" city", " village", "The Village of ")
    # Neighbourhood renames (raw name to reporting name).
    neighborhood_names: tuple[tuple[str, str], ...] = (
        ("Ferncliff - Harlow Park", "Ferncliff-Harlow Park"),
        ("Lower Dale", "Lower Dale-Quarry Bend"),
        ("Quarry Bend", "Lower Dale-Quarry Bend"),
        ("Villages at Tamsin Hill", "Tamsin Hill"),
    )
    neighborhood_projection: Projection = NEIGHBORHOOD_PROJECTION
    # Grid cell size (degrees) of the spatial join's coarse filter.
    grid_cell: float = 0.05
    # Approximate queries: relative standard deviation of the distinct-count sketch
    # and accuracy of the quantile sketch.
    distinct_rsd: float = 0.01
    quantile_accuracy: int = 10000
    # Roster expansion: slots generated per chunk, so no array grows with a stratum.
    roster_chunk: int = 4096


DEFAULT = StudyParams()
