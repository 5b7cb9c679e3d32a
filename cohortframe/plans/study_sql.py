"""Reference SQL (DuckDB dialect) for the study's relational results.

Each constant states what one job returns, written independently of the
DataFrame code, over views named after the input tables. The tests run the
SQL in DuckDB and compare it with the Spark result. The shared common table
expressions are built once and prefixed to each statement.
"""

from __future__ import annotations

from cohortframe.sources.tables import COUNT_COLUMNS, GRADE_COLUMNS

GRADES = ["K"] + [str(g) for g in range(1, 13)]


def _digits(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN CAST({c} AS BIGINT) END"


def _decimal(c: str) -> str:
    return (
        f"CASE WHEN {c} <> '< 10' AND regexp_full_match({c}, '[0-9]+([.][0-9]+)?') "
        f"THEN CAST({c} AS DOUBLE) END"
    )


def _escape(pattern: str) -> str:
    out = "".join("\\" + ch if ch in "\\.^$|?*+()[]{}" else ch for ch in pattern)
    return out.replace("'", "''")


def _replace_first(expr: str, pattern: str, value: str) -> str:
    """First occurrence of a literal replaced (DuckDB's regexp_replace without 'g')."""
    return f"regexp_replace({expr}, '{_escape(pattern)}', '{value.replace(chr(39), chr(39) * 2)}')"


def _title(expr: str) -> str:
    """Title case with words split at spaces and hyphens."""
    return (
        f"array_to_string(list_transform(string_split(lower({expr}), '-'), "
        f"lambda p: array_to_string(list_transform(string_split(p, ' '), "
        f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')), '-')"
    )


def _before(expr: str, delim: str) -> str:
    return f"split_part({expr}, '{delim}', 1)"


def _norm_street(expr: str) -> str:
    s = _title(expr)
    for m in ("Apt ", "#", "Unit ", "Fl "):
        s = _before(s, m)
    return f"trim({s})"


SCHOOL_SHORT = (
    "CASE {e} WHEN 'Harlow Park Fundamental Academy of Languages' THEN 'Harlow Park Academy' "
    "WHEN 'Tamsin Hill-Ferncliff School' THEN 'Tamsin Ferncliff School' "
    "WHEN 'Riverton Center for Gifted and Exceptional Students' THEN 'Riverton Gifted Center' "
    "WHEN 'Academy for Multilingual Immersion and World Studies' THEN 'AMWS School' ELSE {e} END"
)


def _short(expr: str) -> str:
    e = _replace_first(_replace_first(expr, "High School", "HS"), ".", "")
    return SCHOOL_SHORT.format(e=e)


COHORT_CTES = f"""
profile AS (
  SELECT p.person_id, p.record_no, p.gender, p.birth_date, p.street, p.city, p.state, p.postal,
         d.ethnicity, d.race
  FROM persons p JOIN demographics d ON p.person_id = d.person_id
),
ed AS (
  SELECT v.encounter_id, pr.person_id, pr.gender, pr.ethnicity, pr.race, pr.birth_date,
         CAST(v.arrived_at AS DATE) AS contact_date, CAST(v.discharged_at AS DATE) AS discharge_date,
         v.disposition, pr.street, pr.city, pr.state, pr.postal, v.dx_code, v.dx_name, c.category,
         0 AS admission, 1 AS ed
  FROM visits v
  JOIN profile pr ON v.record_no = pr.record_no
  LEFT JOIN dx_categories c ON v.dx_code = c.dx_code
  WHERE v.arrived_at >= TIMESTAMP '2019-01-01'
    AND v.disposition NOT LIKE '%LWBS%' AND v.disposition <> 'ED Dismiss - Never Arrived'
    AND v.site NOT LIKE '%URGENT%'
    AND v.room NOT LIKE '%URG%' AND v.room NOT LIKE '%MAS%' AND v.room NOT LIKE '%UC%'
    AND v.room NOT LIKE '%AND%' AND v.room NOT LIKE '%GRN%'
    AND (v.dx_code LIKE 'F%' OR v.dx_code LIKE 'R45%')
),
ip AS (
  SELECT DISTINCT s.encounter_id, s.person_id, pr.gender, pr.ethnicity, pr.race,
         CAST(s.birth_date AS DATE) AS birth_date, CAST(s.admitted_at AS DATE) AS contact_date,
         pr.street, pr.city, pr.state, pr.postal, s.dx_code, s.dx_name, c.category,
         1 AS admission, 0 AS ed
  FROM stays s
  JOIN profile pr ON s.person_id = pr.person_id
  LEFT JOIN dx_categories c ON s.dx_code = c.dx_code
  WHERE s.admitted_at >= TIMESTAMP '2019-01-01'
    AND (s.dx_code LIKE 'F%' OR s.dx_code LIKE 'R45%' OR EXISTS (
      SELECT 1 FROM unit_rules r WHERE r.unit = s.unit
        AND (r.from_ts IS NULL OR CASE WHEN r.from_inclusive THEN s.admitted_at >= r.from_ts
                                       ELSE s.admitted_at > r.from_ts END)
        AND (r.to_ts IS NULL OR CASE WHEN r.to_inclusive THEN s.admitted_at <= r.to_ts
                                     ELSE s.admitted_at < r.to_ts END)))
),
cohorts AS (
  SELECT encounter_id, person_id, gender, ethnicity, race, birth_date, contact_date, discharge_date,
         disposition, street, city, state, postal, dx_code, dx_name, category, admission, ed FROM ed
  UNION ALL
  SELECT encounter_id, person_id, gender, ethnicity, race, birth_date, contact_date, NULL, NULL,
         street, city, state, postal, dx_code, dx_name, category, admission, ed FROM ip
),
members AS (SELECT DISTINCT person_id, school FROM membership WHERE school IS NOT NULL),
linked AS (SELECT c.*, m.school FROM cohorts c JOIN members m ON c.person_id = m.person_id),
merged_wide AS (
  SELECT encounter_id, person_id, gender,
         CASE WHEN ethnicity = 'Hispanic' THEN 'Hispanic'
              WHEN race = 'Black or African American' THEN 'Black' ELSE 'Other' END AS race,
         birth_date, contact_date, category, admission, max_ed AS ed, school,
         street, city, state, postal
  FROM (SELECT *, max(ed) OVER (PARTITION BY encounter_id) AS max_ed,
               max(admission) OVER (PARTITION BY encounter_id) AS max_adm FROM linked)
  WHERE admission = max_adm
),
merged AS (
  SELECT encounter_id, person_id, gender, race, birth_date, contact_date, category, admission, ed, school
  FROM merged_wide
),
graded AS (
  SELECT *, CASE WHEN age IS NULL THEN NULL WHEN age < 6 THEN 'K' ELSE CAST(age - 5 AS VARCHAR) END AS grade,
         CASE WHEN age < 6 THEN 1 ELSE age - 4 END AS grade_no
  FROM (
    SELECT *, CAST(floor(date_diff('day', birth_date, make_date(school_year, 9, 1)) / 365.25) AS INTEGER) AS age
    FROM (
      SELECT *, CASE WHEN contact_date >= DATE '2023-09-01' THEN 2023
                     WHEN contact_date >= DATE '2022-09-01' THEN 2022
                     WHEN contact_date >= DATE '2021-09-01' THEN 2021
                     WHEN contact_date >= DATE '2020-09-01' THEN 2020
                     WHEN contact_date >= DATE '2019-09-01' THEN 2019 ELSE 2018 END AS school_year
      FROM merged)
  )
)"""

_ENROLL_SUMS = ", ".join(
    f"COALESCE(SUM(COALESCE({_digits(c)}, 0)), 0) AS \"{g}\"" for g, c in zip(GRADES, GRADE_COLUMNS)
)

ENROLL_CTES = f"""
enroll_wide AS (SELECT {_ENROLL_SUMS} FROM headcounts WHERE district = 'Riverton City Schools'),
enroll AS (
  SELECT grade, CAST(students AS BIGINT) AS students
  FROM (UNPIVOT enroll_wide ON COLUMNS(*) INTO NAME grade VALUE students)
)"""

_STRATA_CELLS = """
strata_in AS (
  SELECT building_irn, district, {short} AS school,
         {female} AS female, {male} AS male, {black} AS black, COALESCE({latino}, 1) AS hispanic
  FROM headcounts
),
strata_m AS (
  SELECT *, female + male AS total, female + male - hispanic - black AS other,
         CASE WHEN female + male = 0 THEN NULL ELSE male / (female + male) END AS p
  FROM strata_in
),
strata_all AS (
  SELECT building_irn, district, school, 'Black' AS race, 'Male' AS gender, CAST(ceil(black * p) AS BIGINT) AS students FROM strata_m
  UNION ALL SELECT building_irn, district, school, 'Black', 'Female', CAST(ceil(black - black * p) AS BIGINT) FROM strata_m
  UNION ALL SELECT building_irn, district, school, 'Other', 'Male', CAST(ceil(other * p) AS BIGINT) FROM strata_m
  UNION ALL SELECT building_irn, district, school, 'Other', 'Female', CAST(ceil(other - other * p) AS BIGINT) FROM strata_m
  UNION ALL SELECT building_irn, district, school, 'Hispanic', 'Male', CAST(ceil(hispanic * p) AS BIGINT) FROM strata_m
  UNION ALL SELECT building_irn, district, school, 'Hispanic', 'Female', CAST(ceil(hispanic - hispanic * p) AS BIGINT) FROM strata_m
),
strata AS (SELECT school, race, gender, students FROM strata_all WHERE district = 'Riverton City Schools')
""".format(
    short=_short("school"),
    female=_decimal("female"),
    male=_decimal("male"),
    black=_decimal("black"),
    latino=_decimal("latino"),
)

FRAME_CTES = """
sizes AS (SELECT school, race, gender, CAST(SUM(students) AS BIGINT) AS slots FROM strata GROUP BY ALL),
slots AS (
  SELECT school, race, gender, CAST(unnest(range(1, slots + 1)) AS BIGINT) AS student_id FROM sizes
),
patients AS (
  SELECT person_id, school, race, gender,
         row_number() OVER (PARTITION BY school, race, gender ORDER BY person_id) AS slot_no
  FROM (SELECT DISTINCT person_id, school, race, gender FROM merged)
),
frame_raw AS (
  SELECT s.school, s.race, s.gender, s.student_id, pt.person_id,
         m.encounter_id, m.contact_date, m.category, m.admission, m.ed
  FROM slots s
  LEFT JOIN patients pt ON s.school = pt.school AND s.race = pt.race AND s.gender = pt.gender
                        AND s.student_id = pt.slot_no
  LEFT JOIN merged m ON m.person_id = pt.person_id AND m.school = pt.school
                     AND m.race = pt.race AND m.gender = pt.gender
),
frame AS (
  SELECT {label} AS school, f.race, f.gender, f.encounter_id, f.contact_date, f.category,
         f.admission, f.ed, f.personal_id, t.school_type,
         CASE WHEN f.admission = 1 OR f.ed = 1 THEN f.personal_id END AS patient_id
  FROM (SELECT *, COALESCE(person_id, 'slot:' || school || '|' || race || '|' || gender || '|'
                                       || CAST(student_id AS VARCHAR)) AS personal_id
        FROM frame_raw) f
  JOIN (SELECT DISTINCT school, school_type FROM school_types) t ON f.school = t.school
),
stratum AS (
  SELECT school, race, gender, count(DISTINCT personal_id) AS students,
         count(DISTINCT patient_id) AS patients, count(DISTINCT encounter_id) AS encounters,
         1000.0 * count(DISTINCT patient_id) / count(DISTINCT personal_id) AS patient_rate,
         1000.0 * count(DISTINCT encounter_id) / count(DISTINCT personal_id) AS encounter_rate
  FROM frame GROUP BY ALL
)""".format(label=_replace_first(_replace_first("f.school", " School", ""), " HS", ""))


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


EMERGENCY_COHORT_SQL = _with(COHORT_CTES) + "SELECT * FROM ed"
INPATIENT_COHORT_SQL = _with(COHORT_CTES) + "SELECT * FROM ip"
LINKED_ENCOUNTERS_SQL = _with(COHORT_CTES) + (
    "SELECT encounter_id, person_id, admission, ed, contact_date, school FROM linked"
)
MERGED_ENCOUNTERS_SQL = _with(COHORT_CTES) + "SELECT * FROM merged"
SCHOOL_AGE_GRADE_SQL = _with(COHORT_CTES) + (
    "SELECT encounter_id, person_id, contact_date, school_year, age, grade, grade_no FROM graded"
)
GRADE_ENROLLMENT_SQL = _with(ENROLL_CTES) + "SELECT * FROM enroll"

GRADE_REPORT_SQL = _with(COHORT_CTES, ENROLL_CTES) + """
, measures AS (
  SELECT grade, count(DISTINCT person_id) AS patients, sum(admission) AS admissions, sum(ed) AS ed,
         count(*) AS encounters
  FROM graded WHERE grade IS NOT NULL GROUP BY grade
)
SELECT * FROM (
  SELECT COALESCE(m.grade, e.grade) AS grade, m.patients, CAST(m.admissions AS BIGINT) AS admissions,
         CAST(m.ed AS BIGINT) AS ed, m.encounters, e.students,
         CASE WHEN e.students <> 0 THEN 1000.0 * m.patients / e.students END AS patient_rate,
         CASE WHEN e.students <> 0 THEN 1000.0 * m.admissions / e.students END AS admission_rate,
         CASE WHEN e.students <> 0 THEN 1000.0 * m.encounters / e.students END AS encounter_rate,
         CASE WHEN COALESCE(m.grade, e.grade) = 'K' THEN 1
              ELSE CAST(COALESCE(m.grade, e.grade) AS INTEGER) + 1 END AS grade_no
  FROM measures m FULL JOIN enroll e ON m.grade = e.grade
) WHERE grade_no < 14
"""

UNLINKED_ENCOUNTERS_SQL = _with(COHORT_CTES) + """
SELECT encounter_id, person_id, 'ed' AS feed, contact_date FROM ed
WHERE person_id NOT IN (SELECT person_id FROM members)
UNION ALL
SELECT encounter_id, person_id, 'inpatient', contact_date FROM ip
WHERE person_id NOT IN (SELECT person_id FROM members)
"""

UNCATEGORIZED_CODES_SQL = _with(COHORT_CTES) + (
    "SELECT dx_code, count(*) AS rows FROM cohorts WHERE category IS NULL GROUP BY dx_code"
)

UNIT_RULE_HITS_SQL = _with(COHORT_CTES) + """
SELECT r.unit, (
  SELECT count(DISTINCT s.encounter_id) FROM stays s
  WHERE s.unit = r.unit AND s.admitted_at >= TIMESTAMP '2019-01-01'
    AND (r.from_ts IS NULL OR CASE WHEN r.from_inclusive THEN s.admitted_at >= r.from_ts ELSE s.admitted_at > r.from_ts END)
    AND (r.to_ts IS NULL OR CASE WHEN r.to_inclusive THEN s.admitted_at <= r.to_ts ELSE s.admitted_at < r.to_ts END)
    AND NOT COALESCE(s.dx_code LIKE 'F%' OR s.dx_code LIKE 'R45%', FALSE)
    AND s.person_id IN (SELECT person_id FROM profile)
) AS encounters
FROM unit_rules r
"""

ED_TO_ADMISSION_SQL = _with(COHORT_CTES) + (
    "SELECT DISTINCT encounter_id, person_id, contact_date, school FROM merged WHERE admission = 1 AND ed = 1"
)

REPEAT_PATIENTS_SQL = _with(COHORT_CTES) + """
SELECT person_id, count(DISTINCT encounter_id) AS encounters, min(contact_date) AS first_contact,
       max(contact_date) AS last_contact
FROM merged GROUP BY person_id HAVING count(DISTINCT encounter_id) >= 2
"""

ENCOUNTERS_BY_CATEGORY_SQL = _with(COHORT_CTES) + """
SELECT category, school_year, count(*) AS encounters, CAST(sum(admission) AS BIGINT) AS admissions,
       CAST(sum(ed) AS BIGINT) AS ed, count(DISTINCT person_id) AS patients
FROM graded GROUP BY category, school_year
"""

RECODE_RACE_SQL = """
SELECT person_id, ethnicity, race,
       CASE WHEN ethnicity = 'Hispanic' THEN 'Hispanic'
            WHEN race = 'Black or African American' THEN 'Black' ELSE 'Other' END AS "group"
FROM demographics
"""

DEMOGRAPHIC_CONFLICTS_SQL = """
SELECT person_id, count(DISTINCT (ethnicity, race)) AS variants, count(*) AS rows
FROM demographics GROUP BY person_id HAVING count(DISTINCT (ethnicity, race)) >= 2
"""

MULTI_SCHOOL_STUDENTS_SQL = """
SELECT person_id, count(DISTINCT school) AS schools, list_sort(list(DISTINCT school)) AS school_list
FROM membership WHERE school IS NOT NULL GROUP BY person_id HAVING count(DISTINCT school) >= 2
"""

BUILDING_GRADES_SQL = " UNION ALL ".join(
    f"SELECT building_irn, district, '{g}' AS grade, {_digits(c)} AS students, {c} = '< 10' AS suppressed "
    "FROM headcounts"
    for g, c in zip(GRADES, GRADE_COLUMNS)
)

DISTRICT_CATALOG_SQL = """
SELECT district, count(DISTINCT building_irn) AS buildings,
       CAST(sum({graded}) AS BIGINT) AS students, CAST(sum({supp}) AS BIGINT) AS suppressed_cells
FROM headcounts GROUP BY district
""".format(
    graded=" + ".join(f"COALESCE({_digits(c)}, 0)" for c in GRADE_COLUMNS),
    supp=" + ".join(f"CASE WHEN {c} = '< 10' THEN 1 ELSE 0 END" for c in COUNT_COLUMNS),
)

CANONICALIZE_SCHOOL_NAMES_SQL = f"SELECT building_irn, school, {_short('school')} AS short_name FROM headcounts"

UNSUPPRESS_COUNTS_SQL = """
SELECT building_irn, female, male, black, hispanic, multi, grade_other, female + male AS total,
       female + male - hispanic - black AS other
FROM (SELECT building_irn, {female} AS female, {male} AS male, {black} AS black,
             COALESCE({latino}, 1) AS hispanic, {multi} AS multi, {other} AS grade_other FROM headcounts)
""".format(
    female=_decimal("female"), male=_decimal("male"), black=_decimal("black"),
    latino=_decimal("latino"), multi=_decimal("multi"), other=_decimal("grade_other"),
)

SCHOOL_STRATA_SQL = _with(_STRATA_CELLS) + "SELECT * FROM strata"

DISTRICT_SLOT_TOTALS_SQL = _with(_STRATA_CELLS) + """
SELECT district, race, gender, CAST(sum(students) AS BIGINT) AS students,
       count(DISTINCT CASE WHEN students IS NULL THEN building_irn END) AS unknown_buildings
FROM strata_all GROUP BY district, race, gender
"""

STUDENT_SLOTS_SQL = _with(_STRATA_CELLS, FRAME_CTES) + "SELECT * FROM slots"
ASSIGN_SLOTS_SQL = _with(COHORT_CTES, _STRATA_CELLS, FRAME_CTES) + "SELECT * FROM patients"
SLOT_OVERFLOW_SQL = _with(COHORT_CTES, _STRATA_CELLS, FRAME_CTES) + """
SELECT p.person_id, p.school, p.race, p.gender, p.slot_no,
       CASE WHEN z.slots IS NULL OR z.slots <= 0 THEN 'no stratum' ELSE 'stratum full' END AS reason
FROM patients p LEFT JOIN sizes z ON p.school = z.school AND p.race = z.race AND p.gender = z.gender
WHERE z.slots IS NULL OR p.slot_no > z.slots
"""
POPULATION_FRAME_SQL = _with(COHORT_CTES, _STRATA_CELLS, FRAME_CTES) + "SELECT * FROM frame"
PATIENT_ROWS_SQL = _with(COHORT_CTES, _STRATA_CELLS, FRAME_CTES) + "SELECT * FROM frame WHERE patient_id IS NOT NULL"
STRATUM_REPORT_SQL = _with(COHORT_CTES, _STRATA_CELLS, FRAME_CTES) + "SELECT * FROM stratum"
TOP_STRATA_BY_RATE_SQL = _with(COHORT_CTES, _STRATA_CELLS, FRAME_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY encounter_rate DESC, school, race, gender) AS INTEGER) AS rank,
       school, race, gender, students, encounters, encounter_rate
FROM stratum WHERE students >= 20
ORDER BY encounter_rate DESC, school, race, gender LIMIT 10
"""

ANNUAL_GRADE_REPORT_SQL = _with(COHORT_CTES, ENROLL_CTES) + """
SELECT * FROM (
  SELECT g.school_year, g.grade, count(DISTINCT g.person_id) AS patients,
         CAST(sum(g.admission) AS BIGINT) AS admissions, CAST(sum(g.ed) AS BIGINT) AS ed,
         count(*) AS encounters, e.students,
         CASE WHEN e.students <> 0 THEN 1000.0 * count(DISTINCT g.person_id) / e.students END AS patient_rate,
         CASE WHEN e.students <> 0 THEN 1000.0 * count(*) / e.students END AS encounter_rate,
         CASE WHEN g.grade = 'K' THEN 1 ELSE CAST(g.grade AS INTEGER) + 1 END AS grade_no
  FROM graded g JOIN enroll e ON g.grade = e.grade
  GROUP BY g.school_year, g.grade, e.students
) WHERE grade_no < 14
"""

SCHOOL_TYPE_REPORT_SQL = _with(COHORT_CTES, _STRATA_CELLS, FRAME_CTES) + """
SELECT school_type, count(DISTINCT personal_id) AS students, count(DISTINCT patient_id) AS patients,
       count(DISTINCT encounter_id) AS encounters,
       1000.0 * count(DISTINCT patient_id) / count(DISTINCT personal_id) AS patient_rate,
       1000.0 * count(DISTINCT encounter_id) / count(DISTINCT personal_id) AS encounter_rate
FROM frame GROUP BY school_type
"""

GRADE_REPORT_BY_DISTRICT_SQL = _with(COHORT_CTES) + """
, dschools AS (SELECT DISTINCT district, {short} AS school FROM headcounts),
denc AS (SELECT g.*, d.district FROM graded g JOIN dschools d ON g.school = d.school),
dwide AS (SELECT district, {sums} FROM headcounts GROUP BY district),
denroll AS (
  SELECT district, grade, CAST(students AS BIGINT) AS students
  FROM (UNPIVOT dwide ON COLUMNS(* EXCLUDE district) INTO NAME grade VALUE students)
),
dm AS (
  SELECT district, grade, count(DISTINCT person_id) AS patients, sum(admission) AS admissions,
         sum(ed) AS ed, count(*) AS encounters
  FROM denc WHERE grade IS NOT NULL GROUP BY district, grade
)
SELECT * FROM (
  SELECT COALESCE(m.district, e.district) AS district, COALESCE(m.grade, e.grade) AS grade, m.patients,
         CAST(m.admissions AS BIGINT) AS admissions, CAST(m.ed AS BIGINT) AS ed, m.encounters, e.students,
         CASE WHEN e.students <> 0 THEN 1000.0 * m.patients / e.students END AS patient_rate,
         CASE WHEN e.students <> 0 THEN 1000.0 * m.admissions / e.students END AS admission_rate,
         CASE WHEN e.students <> 0 THEN 1000.0 * m.encounters / e.students END AS encounter_rate,
         CASE WHEN COALESCE(m.grade, e.grade) = 'K' THEN 1
              ELSE CAST(COALESCE(m.grade, e.grade) AS INTEGER) + 1 END AS grade_no
  FROM dm m FULL JOIN denroll e ON m.district = e.district AND m.grade = e.grade
) WHERE grade_no < 14
""".format(
    short=_short("school"),
    sums=", ".join(f"COALESCE(SUM(COALESCE({_digits(c)}, 0)), 0) AS \"{g}\"" for g, c in zip(GRADES, GRADE_COLUMNS)),
)

VISITS_BY_SITE_MONTH_SQL = """
SELECT site, CAST(date_trunc('month', arrived_at) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT encounter_id) AS encounters, count(DISTINCT record_no) AS patients
FROM visits GROUP BY ALL
"""

LATE_VISITS_SQL = """
SELECT encounter_id, arrived_at, loaded_at,
       CAST(floor(date_diff('microsecond', COALESCE(discharged_at, arrived_at), loaded_at) / 86400000000.0) AS INTEGER)
         AS lag_days
FROM visits
WHERE date_diff('microsecond', COALESCE(discharged_at, arrived_at), loaded_at) > 7 * 86400000000
"""

FEED_QUALITY_BY_LOAD_DAY_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE dx_code IS NULL) AS null_dx,
       count(*) FILTER (WHERE disposition IS NULL) AS null_disposition,
       count(*) FILTER (WHERE site IS NULL) AS null_site,
       count(*) FILTER (WHERE room IS NULL) AS null_room,
       count(*) FILTER (WHERE record_no NOT IN (SELECT record_no FROM persons)) AS unknown_patient
FROM visits GROUP BY ALL
"""


INGEST_HEADCOUNTS_SQL = " UNION ALL ".join(
    f"SELECT building_irn, '{c}' AS column_name, {c} AS value FROM headcounts "
    f"WHERE {c} IS NOT NULL AND {c} <> '< 10' AND NOT regexp_full_match({c}, '[0-9]+')"
    for c in COUNT_COLUMNS
)

NORMALIZE_ADDRESS_SQL = f"""
SELECT person_id, {_norm_street('street')} AS street, trim({_title('city')}) AS city, state,
       substr(postal, 1, 5) AS postal
FROM persons
"""

ADDRESS_CTES = f"""
keys AS (
  SELECT DISTINCT {_norm_street('street')} AS street, trim({_title('city')}) AS city, state,
         substr(postal, 1, 5) AS postal
  FROM persons
),
pts AS (SELECT DISTINCT source, street, city, state, postal, lon, lat FROM address_points),
c1 AS (
  SELECT k.*, p.lon AS lon1, p.lat AS lat1 FROM keys k
  LEFT JOIN pts p ON p.source = 'census' AND k.street = p.street AND k.city = p.city
                 AND k.state = p.state AND k.postal = p.postal
),
c2 AS (
  SELECT k.*, p.lon AS lon2, p.lat AS lat2 FROM c1 k
  LEFT JOIN pts p ON p.source = 'osm' AND k.street = p.street AND k.city = p.city
                 AND k.state = p.state AND k.postal = p.postal
),
c3 AS (
  SELECT k.*, p.lon AS lon3, p.lat AS lat3 FROM (
    SELECT *, CASE WHEN lat1 IS NULL AND lat2 IS NULL THEN {{repaired}} END AS repaired_street FROM c2) k
  LEFT JOIN pts p ON p.source = 'osm' AND k.repaired_street = p.street AND k.city = p.city
                 AND k.state = p.state AND k.postal = p.postal
),
cascade AS (
  SELECT street, city, state, postal, COALESCE(lon1, lon2, lon3) AS lon, COALESCE(lat1, lat2, lat3) AS lat,
         CASE WHEN lat1 IS NOT NULL THEN 1 WHEN lat2 IS NOT NULL THEN 2 WHEN lat3 IS NOT NULL THEN 3 END AS tier,
         repaired_street
  FROM c3
)"""

_REPAIRS = (
    ("Quary", "Quarry"), ("Ketle", "Kettle"), ("Saltwroks", "Saltworks"), ("Lanturn", "Lantern"),
    ("Cannal", "Canal"), ("Blluf", "Bluff"), ("Old Fery", "Old Ferry"), ("Mil Run", "Mill Run"),
)


def _repaired(expr: str) -> str:
    out = expr
    for p, v in _REPAIRS:
        out = _replace_first(out, p, v)
    return out


ADDRESS_CTES = ADDRESS_CTES.replace("{repaired}", _repaired("street"))

GEOCODE_LOOKUP_SQL = _with(ADDRESS_CTES) + (
    "SELECT street, city, state, postal, lon1 AS lon, lat1 AS lat FROM c1"
)
GEOCODE_CASCADE_SQL = _with(ADDRESS_CTES) + "SELECT * FROM cascade"
GEOCODE_TIER_SUMMARY_SQL = _with(ADDRESS_CTES) + "SELECT tier, count(*) AS addresses FROM cascade GROUP BY tier"
REPAIR_ADDRESS_SQL = f"""
SELECT street, {_repaired('street')} AS repaired
FROM (SELECT DISTINCT {_norm_street('street')} AS street FROM persons WHERE street IS NOT NULL)
"""
FALLBACK_AREA_SQL = _with(ADDRESS_CTES) + """
SELECT street, city, state, postal,
       CASE WHEN strpos(street, 'Kettle') > 0 THEN 'Kettle Point'
            WHEN strpos(street, 'Lantern') > 0 THEN 'Lantern Square'
            WHEN strpos(street, 'Saltworks') > 0 THEN 'Saltmarsh'
            WHEN strpos(street, 'Bluff') > 0 OR strpos(street, 'Canal') > 0 OR strpos(street, 'Old Ferry') > 0
                 OR strpos(street, 'Mill Run') > 0 OR city <> 'Riverton' THEN 'Out of district'
            ELSE 'Unknown' END AS area
FROM cascade WHERE tier IS NULL AND street IS NOT NULL
"""

ADDRESS_DIMENSION_SQL = _with(COHORT_CTES) + """
SELECT DISTINCT street, city, state, postal FROM linked
WHERE street IS NOT NULL AND NOT starts_with(street, '222 ')
"""

INGEST_BOUNDARIES_SQL = """
SELECT geoid, {name} AS municipality, len(parts) AS n_parts,
       CAST(list_sum(list_transform(parts, lambda p: len(p) - 1)) AS INTEGER) AS n_holes,
       list_bool_and(list_transform(parts, lambda p: len(p) > 0 AND list_bool_and(
           list_transform(p, lambda r: len(r) >= 4 AND r[1] = r[-1])))) AS valid
FROM municipalities WHERE state = 'NE' AND county = 'Larkin' AND year = 2021
""".format(
    name=_title(
        _replace_first(_replace_first(_replace_first("namelsad", " city", ""), " village", ""), "The Village of ", "")
    ).replace("{", "{{").replace("}", "}}")
)


def _odd_crossings(ring: str) -> str:
    """Ray casting in SQL: the ray going right from (pt.lon, pt.lat) crosses ``ring`` an odd number of times."""
    a, b = f"{ring}[i]", f"{ring}[i + 1]"
    return (
        f"(len(list_filter(range(1, len({ring})), lambda i: (({a}.lat > pt.lat) <> ({b}.lat > pt.lat)) "
        f"AND (pt.lon < {a}.lon + (pt.lat - {a}.lat) * ({b}.lon - {a}.lon) / ({b}.lat - {a}.lat)))) % 2 = 1)"
    )


_MUNI_NAME = _title(
    _replace_first(_replace_first(_replace_first("namelsad", " city", ""), " village", ""), "The Village of ", "")
)

MUNICIPALITY_OF_POINT_SQL = _with(ADDRESS_CTES) + f"""
, located AS (SELECT street, city, state, postal, lon, lat FROM cascade WHERE tier IS NOT NULL),
mparts AS (
  SELECT {_MUNI_NAME} AS municipality, unnest(parts) AS part
  FROM municipalities WHERE state = 'NE' AND county = 'Larkin' AND year = 2021
)
SELECT DISTINCT pt.street, pt.city, pt.state, pt.postal, m.municipality
FROM located pt JOIN mparts m
  ON pt.lon BETWEEN list_min(list_transform(m.part[1], lambda v: v.lon))
                AND list_max(list_transform(m.part[1], lambda v: v.lon))
 AND pt.lat BETWEEN list_min(list_transform(m.part[1], lambda v: v.lat))
                AND list_max(list_transform(m.part[1], lambda v: v.lat))
WHERE {_odd_crossings("m.part[1]")}
  AND NOT coalesce(list_bool_or(list_transform(m.part[2:], lambda h: {_odd_crossings("h")})), false)
"""


def _lcc_vertex(v: str) -> str:
    """Inverse Lambert conformal conic of one projected vertex ``v`` as a SQL struct, in degrees."""
    from cohortframe.config import NEIGHBORHOOD_PROJECTION
    from cohortframe.functions.geometry import LambertConic

    p = LambertConic(NEIGHBORHOOD_PROJECTION)
    sgn = 1.0 if p.n > 0 else -1.0

    def d(x: float) -> str:
        return f"{x!r}::DOUBLE"

    dx = f"({v}.x - {d(p.fe)})"
    dy = f"({d(p.rho0)} - ({v}.y - {d(p.fn)}))"
    t = f"pow({d(sgn)} * sqrt({dx} * {dx} + {dy} * {dy}) / {d(p.a * p.F)}, {d(1.0 / p.n)})"
    lon = f"degrees(atan2({d(sgn)} * {dx}, {d(sgn)} * {dy}) / {d(p.n)} + {d(p.lon0)})"
    step = f"pi() / 2 - 2 * atan({t} * pow((1 - {d(p.e)} * sin(phi)) / (1 + {d(p.e)} * sin(phi)), {d(p.e / 2)}))"
    lat = f"degrees(list_reduce(range(12), lambda phi, k: {step}, pi() / 2 - 2 * atan({t})))"
    return f"{{'lon': {lon}, 'lat': {lat}}}"


_NBHD_NAME = (
    "CASE neighborhood WHEN 'Ferncliff - Harlow Park' THEN 'Ferncliff-Harlow Park' "
    "WHEN 'Lower Dale' THEN 'Lower Dale-Quarry Bend' WHEN 'Quarry Bend' THEN 'Lower Dale-Quarry Bend' "
    "WHEN 'Villages at Tamsin Hill' THEN 'Tamsin Hill' ELSE neighborhood END"
)
_NBHD_PARTS = (
    f"list_transform(parts, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: {_lcc_vertex('v')})))"
)

REPROJECT_NEIGHBORHOODS_SQL = f"SELECT area_id, neighborhood, {_NBHD_PARTS} AS parts FROM neighborhoods"


def _inside_part(part: str) -> str:
    return (
        f"{_odd_crossings(f'{part}[1]')} AND NOT coalesce(list_bool_or(list_transform({part}[2:], "
        f"lambda h: {_odd_crossings('h')})), false)"
    )


def _in_bbox(part: str) -> str:
    shell = f"{part}[1]"
    return (
        f"pt.lon BETWEEN list_min(list_transform({shell}, lambda v: v.lon)) "
        f"AND list_max(list_transform({shell}, lambda v: v.lon)) "
        f"AND pt.lat BETWEEN list_min(list_transform({shell}, lambda v: v.lat)) "
        f"AND list_max(list_transform({shell}, lambda v: v.lat))"
    )


AREA_CTES = f"""
located AS (SELECT street, city, state, postal, lon, lat FROM cascade WHERE tier IS NOT NULL),
mparts AS (
  SELECT {_MUNI_NAME} AS municipality, unnest(parts) AS part
  FROM municipalities WHERE state = 'NE' AND county = 'Larkin' AND year = 2021
),
nparts AS (SELECT {_NBHD_NAME} AS neighborhood, unnest({_NBHD_PARTS}) AS part FROM neighborhoods),
muni_hit AS (
  SELECT DISTINCT pt.street, pt.city, pt.state, pt.postal, m.municipality
  FROM located pt JOIN mparts m ON {_in_bbox('m.part')} WHERE {_inside_part('m.part')}
),
nbhd_hit AS (
  SELECT DISTINCT pt.street, pt.city, pt.state, pt.postal, n.neighborhood
  FROM located pt JOIN nparts n ON {_in_bbox('n.part')} WHERE {_inside_part('n.part')}
),
assigned AS (
  SELECT * FROM (
    SELECT l.street, l.city, l.state, l.postal,
           CASE WHEN mh.municipality IS NULL THEN 'Out of district'
                WHEN mh.municipality <> 'Riverton' THEN mh.municipality
                ELSE nh.neighborhood END AS area
    FROM located l
    LEFT JOIN muni_hit mh ON l.street = mh.street AND l.city = mh.city AND l.state = mh.state AND l.postal = mh.postal
    LEFT JOIN nbhd_hit nh ON l.street = nh.street AND l.city = nh.city AND l.state = nh.state AND l.postal = nh.postal
  ) WHERE area IS NOT NULL
),
fallback AS (
  SELECT street, city, state, postal,
         CASE WHEN strpos(street, 'Kettle') > 0 THEN 'Kettle Point'
              WHEN strpos(street, 'Lantern') > 0 THEN 'Lantern Square'
              WHEN strpos(street, 'Saltworks') > 0 THEN 'Saltmarsh'
              WHEN strpos(street, 'Bluff') > 0 OR strpos(street, 'Canal') > 0 OR strpos(street, 'Old Ferry') > 0
                   OR strpos(street, 'Mill Run') > 0 OR city <> 'Riverton' THEN 'Out of district'
              ELSE 'Unknown' END AS area
  FROM cascade WHERE tier IS NULL AND street IS NOT NULL
),
areas AS (SELECT * FROM assigned UNION ALL SELECT * FROM fallback),
encounter_areas AS (
  SELECT m.encounter_id, m.person_id, m.gender, m.race, m.birth_date, m.contact_date, m.category,
         m.admission, m.ed, m.school,
         CASE WHEN m.street IS NULL OR starts_with(m.street, '222 ') THEN 'Unknown'
              ELSE coalesce(a.area, 'Unknown') END AS area
  FROM merged_wide m
  LEFT JOIN areas a
    ON {_norm_street('m.street')} IS NOT DISTINCT FROM a.street
   AND trim({_title('m.city')}) IS NOT DISTINCT FROM a.city
   AND m.state IS NOT DISTINCT FROM a.state
   AND substr(m.postal, 1, 5) IS NOT DISTINCT FROM a.postal
)"""

ASSIGN_AREA_SQL = _with(ADDRESS_CTES, AREA_CTES.split("fallback AS (")[0].rstrip().rstrip(",")) + "SELECT * FROM assigned"
ENCOUNTER_AREAS_SQL = _with(COHORT_CTES, ADDRESS_CTES, AREA_CTES) + "SELECT * FROM encounter_areas"
ENCOUNTERS_BY_AREA_YEAR_SQL = _with(COHORT_CTES, ADDRESS_CTES, AREA_CTES) + """
SELECT area, school_year, count(*) AS encounters, count(DISTINCT person_id) AS patients,
       CAST(sum(admission) AS BIGINT) AS admissions
FROM (
  SELECT *, CASE WHEN contact_date >= DATE '2023-09-01' THEN 2023
                 WHEN contact_date >= DATE '2022-09-01' THEN 2022
                 WHEN contact_date >= DATE '2021-09-01' THEN 2021
                 WHEN contact_date >= DATE '2020-09-01' THEN 2020
                 WHEN contact_date >= DATE '2019-09-01' THEN 2019 ELSE 2018 END AS school_year
  FROM encounter_areas)
GROUP BY area, school_year
"""

_ED_TESTS = {
    "since": "v.arrived_at >= TIMESTAMP '2019-01-01'",
    "disposition": "{disposition} NOT LIKE {lwbs} AND {disposition} <> {never}",
    "site": "{site} NOT LIKE {urgent}",
    "room": " AND ".join("{room} NOT LIKE " + f"{{{r}}}" for r in ("urg", "mas", "uc", "_and", "grn")),
    "diagnosis": "({dx_code} LIKE {f} OR {dx_code} LIKE {r45})",
}
_ED_TEXTS = {
    "lwbs": "%LWBS%", "never": "ED Dismiss - Never Arrived", "urgent": "%URGENT%", "urg": "%URG%", "mas": "%MAS%",
    "uc": "%UC%", "_and": "%AND%", "grn": "%GRN%", "f": "F%", "r45": "R45%",
}
_AZ, _az = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _ed_tests(fold: bool) -> dict[str, str]:
    """The emergency cohort's tests on a visit ``v``, with A-Z as a-z if ``fold``."""
    texts = {k: f"'{v.lower() if fold else v}'" for k, v in _ED_TEXTS.items()}
    columns = {c: f"translate(v.{c}, '{_AZ}', '{_az}')" if fold else f"v.{c}" for c in ("disposition", "site", "room", "dx_code")}
    return {name: test.format(**texts, **columns) for name, test in _ED_TESTS.items()}


def _inpatient_test(fold: bool) -> str:
    """The inpatient cohort's test of diagnosis and unit on a stay ``s``."""
    dx, s_unit, r_unit = (f"translate({c}, '{_AZ}', '{_az}')" if fold else c for c in ("s.dx_code", "s.unit", "r.unit"))
    f, r45 = ("f%", "r45%") if fold else ("F%", "R45%")
    return f"""(COALESCE({dx} LIKE '{f}' OR {dx} LIKE '{r45}', FALSE) OR EXISTS (
      SELECT 1 FROM unit_rules r WHERE {r_unit} = {s_unit}
        AND (r.from_ts IS NULL OR CASE WHEN r.from_inclusive THEN s.admitted_at >= r.from_ts ELSE s.admitted_at > r.from_ts END)
        AND (r.to_ts IS NULL OR CASE WHEN r.to_inclusive THEN s.admitted_at <= r.to_ts ELSE s.admitted_at < r.to_ts END)))"""


def _funnel(feed: str, table: str, patient: str, steps: dict[str, str]) -> str:
    """One row per step: what is left of ``table`` after it and all earlier ones."""
    parts, passed = [], "TRUE"
    for at, (name, test) in enumerate(steps.items(), 1):
        passed += f" AND {test}"
        parts.append(
            f"SELECT '{feed}' AS feed, {at} AS step, '{name}' AS name, count(*) AS rows, "
            f"count(DISTINCT encounter_id) AS encounters, count(DISTINCT {patient}) AS patients FROM {table} WHERE {passed}"
        )
    return "\nUNION ALL ".join(parts)


COHORT_ATTRITION_SQL = _with(COHORT_CTES) + "\nUNION ALL ".join([
    _funnel("ed", "visits v", "record_no", {
        "all": "TRUE", "patient": "record_no IN (SELECT record_no FROM persons)",
        "demographics": "record_no IN (SELECT record_no FROM profile)", **_ed_tests(False),
        "linked": "record_no IN (SELECT record_no FROM profile JOIN members USING (person_id))",
        "merged": "encounter_id NOT IN (SELECT encounter_id FROM linked WHERE admission = 1)",
    }),
    _funnel("inpatient", "stays s", "person_id", {
        "all": "TRUE", "patient": "person_id IN (SELECT person_id FROM persons)",
        "demographics": "person_id IN (SELECT person_id FROM profile)", "since": "admitted_at >= TIMESTAMP '2019-01-01'",
        "diagnosis_or_unit": _inpatient_test(False), "linked": "person_id IN (SELECT person_id FROM members)", "merged": "TRUE",
    }),
])

CASE_RULE_DIFFERENCES_SQL = _with(COHORT_CTES, f"""
loose AS (
  SELECT DISTINCT 'ed' AS feed, v.encounter_id FROM visits v JOIN profile USING (record_no)
  WHERE {' AND '.join(_ed_tests(True).values())}
  UNION ALL
  SELECT DISTINCT 'inpatient', s.encounter_id FROM stays s JOIN profile ON s.person_id = profile.person_id
  WHERE s.admitted_at >= TIMESTAMP '2019-01-01' AND {_inpatient_test(True)}
)""", "exact AS (SELECT DISTINCT 'ed' AS feed, encounter_id FROM ed UNION ALL SELECT DISTINCT 'inpatient', encounter_id FROM ip)") + """
SELECT feed, encounter_id, 'case counts' AS included_if FROM (SELECT * FROM exact EXCEPT SELECT * FROM loose)
UNION ALL
SELECT feed, encounter_id, 'case ignored' FROM (SELECT * FROM loose EXCEPT SELECT * FROM exact)
"""

THIRTY_DAY_RETURNS_SQL = _with(COHORT_CTES, f"""
starts AS (
  SELECT person_id, encounter_id, min(began) AS began, bool_or(stay) AS stay FROM (
    SELECT person_id, encounter_id, arrived_at AS began, FALSE AS stay FROM visits v JOIN profile USING (record_no)
    WHERE {' AND '.join(_ed_tests(False).values())}
    UNION ALL
    SELECT s.person_id, s.encounter_id, s.admitted_at, TRUE FROM stays s
    WHERE s.person_id IN (SELECT person_id FROM profile) AND s.admitted_at >= TIMESTAMP '2019-01-01' AND {_inpatient_test(False)}
  ) GROUP BY ALL
),
ends AS (
  SELECT person_id, encounter_id, max(discharged_at) AS discharged_at FROM stays
  WHERE (person_id, encounter_id) IN (SELECT (person_id, encounter_id) FROM ip) GROUP BY ALL HAVING max(discharged_at) IS NOT NULL
)""") + """
SELECT e.person_id, e.encounter_id, e.discharged_at, s.encounter_id AS return_encounter_id, s.began AS returned_at, s.stay AS readmitted
FROM ends e LEFT JOIN starts s ON s.person_id = e.person_id AND s.encounter_id <> e.encounter_id
  AND s.began > e.discharged_at AND s.began <= e.discharged_at + INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY e.person_id, e.encounter_id ORDER BY s.began, s.encounter_id) = 1
"""

STREET_REPAIR_PROPOSALS_SQL = f"""
WITH points AS (SELECT DISTINCT street, city, state, postal FROM address_points),
unlocated AS (
  SELECT street, city, state, postal FROM ({NORMALIZE_ADDRESS_SQL}) WHERE street IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND postal IS NOT NULL
  EXCEPT SELECT * FROM points
),
pairs AS (
  SELECT u.*, substr(u.street, instr(u.street, ' ') + 1) AS name, substr(p.street, instr(p.street, ' ') + 1) AS suggested_name
  FROM unlocated u JOIN points p USING (city, state, postal)
  WHERE u.street LIKE '% %' AND p.street LIKE '% %' AND split_part(u.street, ' ', 1) = split_part(p.street, ' ', 1)
),
near AS (
  SELECT *, levenshtein(name, suggested_name) AS distance FROM pairs WHERE levenshtein(name, suggested_name) <= 2
  QUALIFY distance = min(distance) OVER (PARTITION BY street, city, state, postal)
)
SELECT name, suggested_name, CAST(distance AS INTEGER) AS distance, count(*) AS addresses FROM near GROUP BY ALL
"""

ADDRESS_AREAS_SQL = _with(COHORT_CTES, ADDRESS_CTES, AREA_CTES) + f"""
SELECT d.street, d.city, d.state, d.postal, a.area
FROM (SELECT DISTINCT street, city, state, postal FROM linked WHERE street IS NOT NULL AND street NOT LIKE '222 %') d
LEFT JOIN (SELECT * FROM assigned UNION ALL SELECT * FROM fallback) a
  ON a.street IS NOT DISTINCT FROM {_norm_street('d.street')} AND a.city IS NOT DISTINCT FROM trim({_title('d.city')})
  AND a.state IS NOT DISTINCT FROM d.state AND a.postal IS NOT DISTINCT FROM substr(d.postal, 1, 5)
"""
