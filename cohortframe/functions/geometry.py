"""Geometry as native column expressions.

A polygon column is ``array<array<array<struct<lon, lat>>>>``: parts, then
rings (the first ring of a part is its shell, the others are holes), then
closed vertex lists. Everything below is built from Spark's higher-order
functions, so it runs inside the JVM with no Python round trip.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortframe.config import Projection


def _edge_crosses(a: Column, b: Column, px: Column, py: Column) -> Column:
    """The edge a-b crosses the horizontal ray going right from (px, py)."""
    straddles = (a["lat"] > py) != (b["lat"] > py)
    x_at = a["lon"] + F.try_divide((py - a["lat"]) * (b["lon"] - a["lon"]), b["lat"] - a["lat"])
    return straddles & (px < x_at)


def _on_edge(a: Column, b: Column, px: Column, py: Column) -> Column:
    """(px, py) lies on the closed segment a-b (exact planar test)."""
    cross = (b["lon"] - a["lon"]) * (py - a["lat"]) - (b["lat"] - a["lat"]) * (px - a["lon"])
    return (
        (cross == 0)
        & (px >= F.least(a["lon"], b["lon"]))
        & (px <= F.greatest(a["lon"], b["lon"]))
        & (py >= F.least(a["lat"], b["lat"]))
        & (py <= F.greatest(a["lat"], b["lat"]))
    )


def _edge_indexes(ring: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(-1)))


def _edges_where(ring: Column, pred) -> Column:
    idx = F.when(F.size(ring) >= 2, _edge_indexes(ring)).otherwise(F.array().cast("array<int>"))
    return F.filter(idx, lambda i: pred(F.get(ring, i), F.get(ring, i + 1)))


def ring_contains(ring: Column, px: Column, py: Column) -> Column:
    """Strictly inside the closed ring by ray casting (even-odd rule)."""
    hits = _edges_where(ring, lambda a, b: _edge_crosses(a, b, px, py))
    return (F.size(hits) % 2) == 1


def ring_touches(ring: Column, px: Column, py: Column) -> Column:
    """The point lies on the ring's boundary."""
    return F.size(_edges_where(ring, lambda a, b: _on_edge(a, b, px, py))) > 0


def part_contains(part: Column, px: Column, py: Column) -> Column:
    """Inside the shell and outside every hole; any boundary counts as inside."""
    shell = F.get(part, 0)
    holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
    on_boundary = F.exists(part, lambda r: ring_touches(r, px, py))
    in_shell = ring_contains(shell, px, py)
    in_hole = F.exists(holes, lambda r: ring_contains(r, px, py))
    return on_boundary | (in_shell & ~in_hole)


def part_covers(part: Column, min_lon: Column, min_lat: Column, size: float) -> Column:
    """The whole square of ``size`` degrees from (min_lon, min_lat) is inside the part.

    True if no edge comes near the square and its middle is inside. An edge is
    near if its bounding box meets the square, so some squares are not
    recognised, but none is wrongly.
    """
    margin = size * 1e-6  # covers rounding in the square's corners

    def near(a: Column, b: Column) -> Column:
        return (
            (F.least(a["lon"], b["lon"]) <= min_lon + (size + margin))
            & (F.greatest(a["lon"], b["lon"]) >= min_lon - margin)
            & (F.least(a["lat"], b["lat"]) <= min_lat + (size + margin))
            & (F.greatest(a["lat"], b["lat"]) >= min_lat - margin)
        )

    crossed = F.exists(part, lambda ring: F.size(_edges_where(ring, near)) > 0)
    return ~crossed & part_contains(part, min_lon + size / 2, min_lat + size / 2)


def part_bbox(part: Column) -> Column:
    """Bounding box of a part's shell as struct(min_lon, max_lon, min_lat, max_lat)."""
    shell = F.get(part, 0)
    lons = F.transform(shell, lambda v: v["lon"])
    lats = F.transform(shell, lambda v: v["lat"])
    return F.struct(
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
    )


def ring_is_closed(ring: Column, min_vertices: int = 4) -> Column:
    """At least ``min_vertices`` vertices and the first vertex equals the last."""
    return (F.size(ring) >= min_vertices) & (F.get(ring, 0) == F.element_at(ring, -1))


def polygon_is_valid(parts: Column) -> Column:
    """Every ring of every part is a closed polygon ring."""
    return F.forall(parts, lambda p: (F.size(p) > 0) & F.forall(p, lambda r: ring_is_closed(r)))


def hole_count(parts: Column) -> Column:
    """Rings after the first, summed over parts."""
    return F.aggregate(parts, F.lit(0), lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0)))


class LambertConic:
    """Inverse Lambert conformal conic projection (two standard parallels).

    Follows the ellipsoidal formulas of Snyder, *Map Projections: A Working
    Manual* (USGS 1987), section 15. The projection constants are computed once
    in Python; the per-vertex work is a native expression, with the latitude
    found as the fixed point of the standard series, iterated a fixed number
    of times inside an ``aggregate`` so the plan does not grow with them.
    """

    def __init__(self, p: Projection, iterations: int = 12):
        f = 1.0 / p.inverse_flattening
        self.a = p.semi_major
        self.e = math.sqrt(2 * f - f * f)
        self.lon0 = math.radians(p.origin_lon)
        self.fe = p.false_easting
        self.fn = p.false_northing
        self.iterations = iterations
        phi1, phi2, phi0 = (math.radians(v) for v in (p.parallel_1, p.parallel_2, p.origin_lat))
        m1, m2 = self._m(phi1), self._m(phi2)
        t0, t1, t2 = self._t(phi0), self._t(phi1), self._t(phi2)
        if abs(phi1 - phi2) < 1e-12:
            self.n = math.sin(phi1)
        else:
            self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        self.F = m1 / (self.n * t1**self.n)
        self.rho0 = self.a * self.F * t0**self.n

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def inverse_python(self, x: float, y: float) -> tuple[float, float]:
        """Reference inverse in plain Python (used to check the expression)."""
        sgn = 1.0 if self.n > 0 else -1.0
        dx, dy = x - self.fe, self.rho0 - (y - self.fn)
        rho = sgn * math.hypot(dx, dy)
        theta = math.atan2(sgn * dx, sgn * dy)
        t = (rho / (self.a * self.F)) ** (1 / self.n)
        phi = math.pi / 2 - 2 * math.atan(t)
        for _ in range(50):
            es = self.e * math.sin(phi)
            phi = math.pi / 2 - 2 * math.atan(t * ((1 - es) / (1 + es)) ** (self.e / 2))
        return math.degrees(theta / self.n + self.lon0), math.degrees(phi)

    def inverse(self, x: Column, y: Column) -> Column:
        """struct(lon, lat) in degrees for projected metres (x, y)."""
        sgn = 1.0 if self.n > 0 else -1.0
        dx = x - F.lit(self.fe)
        dy = F.lit(self.rho0) - (y - F.lit(self.fn))
        rho = F.lit(sgn) * F.sqrt(dx * dx + dy * dy)
        theta = F.atan2(F.lit(sgn) * dx, F.lit(sgn) * dy)
        t = F.pow(rho / F.lit(self.a * self.F), F.lit(1.0 / self.n))
        e = self.e
        phi0 = F.lit(math.pi / 2) - 2 * F.atan(t)

        def step(phi: Column, _i: Column) -> Column:
            es = F.lit(e) * F.sin(phi)
            return F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), F.lit(e / 2)))

        phi = F.aggregate(F.sequence(F.lit(1), F.lit(self.iterations)), phi0, step)
        lon = F.degrees(theta / F.lit(self.n) + F.lit(self.lon0))
        return F.struct(lon.alias("lon"), F.degrees(phi).alias("lat"))

    def inverse_parts(self, parts: Column) -> Column:
        """Apply :meth:`inverse` to every vertex of a projected polygon column."""
        return F.transform(
            parts,
            lambda part: F.transform(
                part, lambda ring: F.transform(ring, lambda v: self.inverse(v["x"], v["y"]))
            ),
        )
