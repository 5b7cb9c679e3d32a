"""Home addresses: cleaning, content keys, geocoding against address points.

Geocoding is an exact equi-join of cleaned address keys with a reference
table of address points, one source at a time, instead of per-row calls to
a web service: the keys are deduplicated first, so each distinct location
is looked up once, and only misses move on to the next tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.config import DEFAULT, StudyParams
from cohortframe.functions.text import before_first, contains_any, fold_replacements, title_case

KEY = ["street", "city", "state", "postal"]


def normalize_street(street: Column, params: StudyParams = DEFAULT) -> Column:
    """Title case, cut before each unit marker in turn, trimmed."""
    s = title_case(street)
    for marker in params.unit_markers:
        s = before_first(s, marker)
    return F.trim(s)


def normalize_columns(df: DataFrame, params: StudyParams = DEFAULT) -> list[Column]:
    """Cleaned (street, city, state, postal) of a frame with raw address columns."""
    return [
        normalize_street(F.col("street"), params).alias("street"),
        F.trim(title_case(F.col("city"))).alias("city"),
        F.col("state").alias("state"),
        F.substring(F.col("postal"), 1, 5).alias("postal"),
    ]


def normalize_address(persons: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Every registry address in the geocoder's key form, one row per person."""
    return persons.select("person_id", *normalize_columns(persons, params))


def address_excluded(street: Column, params: StudyParams = DEFAULT) -> Column:
    """Raw streets left out of geocoding: missing, or the shared shelter prefix."""
    return street.isNull() | street.startswith(params.shelter_prefix)


def address_key(params: StudyParams = DEFAULT) -> Column:
    """Content key of a raw address tuple, null for an excluded address.

    A hash of the tuple's JSON (nulls included as keys' absence) is the same
    wherever and whenever the tuple occurs, so encounters can carry the key
    without a join to the address table.
    """
    tup = F.to_json(F.struct(*[F.col(c) for c in KEY]))
    return F.when(~address_excluded(F.col("street"), params), F.sha2(tup, 256))


def address_dimension(encounters: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Distinct raw addresses of the encounters, less excluded ones, with their key."""
    raw = encounters.select(*KEY).distinct()
    return raw.where(~address_excluded(F.col("street"), params)).select(
        address_key(params).alias("address_id"), *KEY
    )


def location_keys(persons: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Distinct cleaned addresses of the registry (nulls are values)."""
    return persons.select(*normalize_columns(persons, params)).distinct()


def source_points(address_points: DataFrame, source: str) -> DataFrame:
    """One point per address key of one source (repeated rows collapse)."""
    pts = address_points.where(F.col("source") == source)
    best = pts.groupBy(*KEY).agg(F.min(F.struct("lon", "lat")).alias("_p"))
    return best.select(*KEY, F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))


def geocode_lookup(keys: DataFrame, address_points: DataFrame, source: str, street_col: str = "street") -> DataFrame:
    """Attach lon/lat of ``source`` to each key; a key with a null part never matches."""
    pts = source_points(address_points, source).withColumnsRenamed(
        {c: f"_pt_{c}" for c in KEY}
    )
    cond = (
        (keys[street_col] == pts["_pt_street"])
        & (keys["city"] == pts["_pt_city"])
        & (keys["state"] == pts["_pt_state"])
        & (keys["postal"] == pts["_pt_postal"])
    )
    return keys.join(pts, cond, "left").drop(*[f"_pt_{c}" for c in KEY])


def repaired_street(street: Column, params: StudyParams = DEFAULT) -> Column:
    return fold_replacements(street, params.street_repairs)


def geocode_cascade(keys: DataFrame, address_points: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Locate each key: primary source, then the default source, then the default
    source with the repaired street. The first hit wins and ``tier`` records it;
    ``repaired_street`` is set for keys that reached the third tier.

    One join finds the points of both sources; only keys that neither has go on.
    """
    first, second = params.primary_source, params.default_source

    def point(source: str) -> Column:
        return F.min(F.when(F.col("source") == source, F.struct("lon", "lat")))

    points = address_points.where(F.col("source").isin(first, second)).groupBy(*KEY).agg(point(first).alias("_first"), point(second).alias("_second"))
    tried = keys.join(points, KEY, "left")
    found = F.coalesce("_first", "_second")
    hits = tried.where(found.isNotNull()).select(
        *KEY, found["lon"].alias("lon"), found["lat"].alias("lat"), F.when(F.col("_first").isNotNull(), 1).otherwise(2).alias("tier"),
        F.lit(None).cast("string").alias("repaired_street"),
    )
    missed = tried.where(found.isNull()).select(*KEY, repaired_street(F.col("street"), params).alias("repaired_street"))
    last = geocode_lookup(missed, address_points, second, street_col="repaired_street")
    return hits.unionByName(last.withColumn("tier", F.when(F.col("lat").isNotNull(), 3)))


def repair_streets(persons: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Distinct cleaned streets with their spelling repairs applied."""
    streets = persons.select(normalize_street(F.col("street"), params).alias("street")).where(
        F.col("street").isNotNull()
    ).distinct()
    return streets.select("street", repaired_street(F.col("street"), params).alias("repaired"))


def fallback_label(street: Column, city: Column, params: StudyParams = DEFAULT) -> Column:
    """Area of an unlocated address from keywords of its unrepaired street and its city."""
    out = None
    for keyword, label in params.fallback_keywords:
        cond = street.contains(keyword)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    outside = contains_any(street, params.fallback_outside) | (city != F.lit(params.core_city))
    out = out.when(outside, F.lit(params.outside_label)) if out is not None else F.when(outside, F.lit(params.outside_label))
    return out.otherwise(F.lit(params.unknown_label))


def fallback_area(located: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Labels for keys that no tier located (street not null)."""
    miss = located.where(F.col("tier").isNull() & F.col("street").isNotNull())
    return miss.select(*KEY, fallback_label(F.col("street"), F.col("city"), params).alias("area"))


def street_repair_proposals(addresses: DataFrame, address_points: DataFrame, most_edits: int = 2) -> DataFrame:
    """Spellings of address points that unlocated streets come close to, with the number of addresses behind each.

    ``addresses`` are distinct cleaned ones. Those with a null part, and those
    that a point of any source has, need no repair. Only the name of a street,
    after the house number, is compared, and only with points of the same number,
    city, state and postal code, so a pair of names is compared as often as one
    place has both. Each address proposes the nearest names within
    ``most_edits`` changed characters, all of them on a tie.
    """
    points = address_points.select(*KEY).distinct()
    unlocated = addresses.select(*KEY).dropna().join(points, KEY, "left_anti")
    number, name = F.substring_index("street", " ", 1), F.expr("substring(street, instr(street, ' ') + 1)")
    place = ["number", "city", "state", "postal"]

    def parts(of: DataFrame, column: str) -> DataFrame:
        return of.where(F.instr("street", " ") > 0).select(number.alias("number"), "city", "state", "postal", name.alias(column))

    pairs = parts(unlocated, "name").join(parts(points, "suggested_name"), place)
    pairs = pairs.where(F.abs(F.length("name") - F.length("suggested_name")) <= most_edits)
    near = pairs.withColumn("distance", F.levenshtein("name", "suggested_name", most_edits)).where("distance between 1 and " + str(most_edits))
    nearest = near.groupBy(*place, "name").agg(F.min("distance").alias("distance"))
    return near.join(nearest, [*place, "name", "distance"]).groupBy("name", "suggested_name", "distance").agg(F.count("*").alias("addresses")).select(
        "name", "suggested_name", "distance", "addresses"
    )
