"""Sources and sinks: workbook decoding, delimited round trip, report CSV, extract SQL."""

import io
import os
import zipfile

from frames import duck

from cohortframe.plans import study
from cohortframe.session import run_folder
from cohortframe.sources import jdbc
from cohortframe.sources.delimited import SCHOOL_LIST_SCHEMA, read_delimited, school_type_lookup
from cohortframe.sources.sinks import read_report_csv, write_report_csv
from cohortframe.sources.tables import read_table
from cohortframe.sources.workbook import column_index, read_sheet, read_workbooks

_M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _tiny_workbook() -> bytes:
    """A two-sheet workbook: shared strings, an inline string, a gap and a junk count (made up)."""
    sheet = (
        f'<worksheet xmlns="{_M}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="C2"><v>42</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>Elm &amp; Oak</t></is></c><c r="B4" t="s"><v>4</v></c>'
        '<c r="C4" t="s"><v>5</v></c></row>'
        "</sheetData></worksheet>"
    )
    shared = ["school", "district", "count", "North School", "Made Up District", "&lt; 10"]
    sst = f'<sst xmlns="{_M}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    wb = (
        f'<workbook xmlns="{_M}" xmlns:r="{_R}"><sheets>'
        '<sheet name="cover" sheetId="1" r:id="rId1"/><sheet name="data" sheetId="2" r:id="rId2"/>'
        "</sheets></workbook>"
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet2.xml"/>'
        '<Relationship Id="rId2" Target="/xl/worksheets/sheet1.xml"/></Relationships>'
    )
    cover = f'<worksheet xmlns="{_M}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", cover)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def test_column_letters():
    assert [column_index(c) for c in ("A", "Z", "AA", "AF")] == [0, 25, 26, 31]


def test_read_sheet_by_name():
    rows = read_sheet(_tiny_workbook(), "data")
    assert rows == [["school", "district", "count"], ["North School", None, "42"], [], ["Elm & Oak", "Made Up District", "< 10"]]


def test_read_workbooks_in_spark(spark):
    folder = run_folder(spark, "test_workbooks")
    local = folder[5:] if folder.startswith("file:") else folder
    os.makedirs(local)
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(local, name), "wb") as fh:
            fh.write(_tiny_workbook())
    df = read_workbooks(spark, folder, [("school", "text"), None, ("count", "numeric")], sheet="data")
    got = sorted((r.school, r["count"], r.row_no) for r in df.collect())
    assert got == [("Elm & Oak", None, 4), ("Elm & Oak", None, 4), ("North School", 42.0, 2), ("North School", 42.0, 2)]


def test_delimited_round_trip(spark, sf001):
    folder = run_folder(spark, "test_delimited")
    src = read_table(spark, sf001, "school_types")
    src.write.option("header", True).option("sep", "|").option("nullValue", "NA").csv(folder)
    back = read_delimited(spark, folder, SCHOOL_LIST_SCHEMA, sep="|")
    assert sorted(back.collect()) == sorted(src.collect())
    assert school_type_lookup(back).count() == src.select("school", "school_type").distinct().count()


def test_report_csv_round_trip_keeps_nulls_and_order(spark, sf001):
    report = study.grade_report(spark, sf001)
    folder = run_folder(spark, "test_report")
    write_report_csv(report, folder, order_by=["grade_no"])
    local = folder[5:] if folder.startswith("file:") else folder
    files = [f for f in os.listdir(local) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(local, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("grade,patients") and lines[1].startswith("K,")
    back = read_report_csv(spark, folder, report.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_extract_sql_matches_cohorts(spark, sf001):
    con = duck(sf001)
    for sql, name in ((jdbc.emergency_extract_sql(), "emergency_cohort"), (jdbc.inpatient_extract_sql(), "inpatient_cohort")):
        got = con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        assert got == getattr(study, name)(spark, sf001).count()


def _geojson_feature(r):
    coords = [[[[v.lon, v.lat] for v in ring] for ring in part] for part in r.parts]
    if len(coords) == 1:
        geometry = {"type": "Polygon", "coordinates": coords[0]}
    else:
        geometry = {"type": "MultiPolygon", "coordinates": coords}
    return {"type": "Feature", "properties": {"geoid": r.geoid, "namelsad": r.namelsad}, "geometry": geometry}


def test_geojson_round_trip_of_boundaries(spark, sf001):
    import json

    from cohortframe.sources.boundaries import read_geojson

    munis = read_table(spark, sf001, "municipalities").collect()
    features = [_geojson_feature(r) for r in munis]
    folder = run_folder(spark, "test_geojson")
    local = folder[5:] if folder.startswith("file:") else folder
    os.makedirs(os.path.join(local, "collection"))
    os.makedirs(os.path.join(local, "sequence"))
    with open(os.path.join(local, "collection", "layer.geojson"), "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    with open(os.path.join(local, "sequence", "layer.geojsonl"), "w") as fh:
        fh.write("\n".join(json.dumps(f) for f in features))
    expected = sorted((r.geoid, r.namelsad, str(r.parts)) for r in munis)
    for sub, seq in (("collection", False), ("sequence", True)):
        got = read_geojson(spark, f"{folder}/{sub}", ["geoid", "namelsad"], sequence=seq).collect()
        assert sorted((r.geoid, r.namelsad, str(r.parts)) for r in got) == expected
