"""Cohort extracts pushed into the hospital's relational database over JDBC.

The two extracts are rendered as SQL from the study parameters, so the
filters and joins run inside the database and only cohort rows cross the
wire. Reads can be split into ranges of a numeric column, one range per
Spark task, so a large extract is fetched in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortframe.config import DEFAULT, StudyParams

# Database object for each input role; override to match the hospital schema.
DEFAULT_TABLES = {
    "visits": "visits",
    "stays": "stays",
    "persons": "persons",
    "demographics": "demographics",
    "dx_categories": "dx_categories",
    "unit_rules": "unit_rules",
}


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _like_any(col: str, prefixes) -> str:
    return "(" + " OR ".join(f"{col} LIKE {_quote(p + '%')}" for p in prefixes) + ")"


def emergency_extract_sql(params: StudyParams = DEFAULT, tables: dict[str, str] | None = None) -> str:
    t = {**DEFAULT_TABLES, **(tables or {})}
    excl = [f"v.disposition NOT LIKE {_quote('%' + s + '%')}" for s in params.ed_disposition_contains]
    excl += [f"v.disposition <> {_quote(s)}" for s in params.ed_disposition_equals]
    excl += [f"v.site NOT LIKE {_quote('%' + s + '%')}" for s in params.ed_site_contains]
    excl += [f"v.room NOT LIKE {_quote('%' + s + '%')}" for s in params.ed_room_contains]
    since = params.since.strftime("%Y-%m-%d %H:%M:%S")
    return f"""
SELECT v.encounter_id, p.person_id, p.gender, d.ethnicity, d.race, p.birth_date,
       CAST(v.arrived_at AS DATE) AS contact_date, CAST(v.discharged_at AS DATE) AS discharge_date,
       v.disposition, p.street, p.city, p.state, p.postal, v.dx_code, v.dx_name, c.category,
       0 AS admission, 1 AS ed
FROM {t['visits']} v
JOIN {t['persons']} p ON v.record_no = p.record_no
JOIN {t['demographics']} d ON p.person_id = d.person_id
LEFT JOIN {t['dx_categories']} c ON v.dx_code = c.dx_code
WHERE v.arrived_at >= TIMESTAMP '{since}'
  AND {' AND '.join(excl)}
  AND {_like_any('v.dx_code', params.dx_prefixes)}
""".strip()


def inpatient_extract_sql(params: StudyParams = DEFAULT, tables: dict[str, str] | None = None) -> str:
    t = {**DEFAULT_TABLES, **(tables or {})}
    since = params.since.strftime("%Y-%m-%d %H:%M:%S")
    return f"""
SELECT DISTINCT s.encounter_id, s.person_id, p.gender, d.ethnicity, d.race,
       CAST(s.birth_date AS DATE) AS birth_date, CAST(s.admitted_at AS DATE) AS contact_date,
       p.street, p.city, p.state, p.postal, s.dx_code, s.dx_name, c.category,
       1 AS admission, 0 AS ed
FROM {t['stays']} s
JOIN {t['persons']} p ON s.person_id = p.person_id
JOIN {t['demographics']} d ON s.person_id = d.person_id
LEFT JOIN {t['dx_categories']} c ON s.dx_code = c.dx_code
WHERE s.admitted_at >= TIMESTAMP '{since}'
  AND ({_like_any('s.dx_code', params.dx_prefixes)[1:-1]} OR EXISTS (
    SELECT 1 FROM {t['unit_rules']} r
    WHERE r.unit = s.unit
      AND (r.from_ts IS NULL OR (r.from_inclusive AND s.admitted_at >= r.from_ts)
           OR (NOT r.from_inclusive AND s.admitted_at > r.from_ts))
      AND (r.to_ts IS NULL OR (r.to_inclusive AND s.admitted_at <= r.to_ts)
           OR (NOT r.to_inclusive AND s.admitted_at < r.to_ts))))
""".strip()


def read_extract(
    spark: SparkSession,
    url: str,
    sql: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Run ``sql`` in the database and read its rows.

    With ``partition_column`` and bounds the query is read as that many
    ranges of the column in parallel tasks; otherwise as one task.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column:
        return spark.read.jdbc(
            url,
            f"({sql}) extract",
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.format("jdbc").options(url=url, query=sql, **props).load()
