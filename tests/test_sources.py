"""File sources: round trips through files the tests write themselves."""

import csv
import json
import os

import pytest
from pyspark.sql import functions as F
from atlaspark.operators.geometry import geojson_feature
from atlaspark.operators.panel import flatten_pages
from atlaspark.sources.files import read_csv_folder, read_geojson_boundaries, read_page_files
from atlaspark.sources.tables import load

from conftest import as_multiset


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def test_series_folder_aligns_by_name_and_skips_incomplete_files(spark, tmp_path):
    d = tmp_path / "landed"
    d.mkdir()
    # Made-up series files in three layouts.
    write_csv(d / "a.csv", ["year", "country", "value", "unit", "category", "indicator", "source", "country_code"],
              [[2000, "Aland", 1.5, "tC", "C", "I", "S", "AA"], [2001, "Aland, North", "", "tC", "C", "I", "S", "AA"]])
    write_csv(d / "b.csv", ["country_code", "note", "year", "value", "country", "unit", "category", "indicator", "source"],
              [["BB", "a note, with a comma", 2000, -2, "Bland", "tC", "C", "I", "S2"]])
    write_csv(d / "c.csv", ["year", "country", "value"], [[2000, "Cland", 3]])
    df, skipped = read_csv_folder(spark, str(d), required=["year", "value", "country_code"])
    assert [os.path.basename(p) for p in skipped] == ["c.csv"]
    got = sorted((os.path.basename(r.file_name), r.year, r.country, r.value, r.country_code, r.note) for r in df.collect())
    assert got == [
        ("a.csv", 2000, "Aland", 1.5, "AA", None),
        ("a.csv", 2001, "Aland, North", None, "AA", None),
        ("b.csv", 2000, "Bland", -2.0, "BB", "a note, with a comma"),
    ]


def test_geojson_round_trip(spark, odd, tmp_path):
    b = load(spark, odd, "boundaries")
    props = F.struct("name", "french_short", "iso_3166_1_alpha_2_codes")
    lines = b.select(geojson_feature(F.col("feature_id"), props, F.col("geometry")).alias("f"))
    path = str(tmp_path / "features")
    lines.write.text(path)
    back = read_geojson_boundaries(spark, path)

    def norm(rows):
        out = []
        for r in rows:
            g = None if r.geometry is None else (r.geometry.type, json.dumps(json.loads(r.geometry.coordinates)) if r.geometry.coordinates else None)
            out.append((r.feature_id, r.name, r.french_short, r.iso_3166_1_alpha_2_codes, g))
        return sorted(out, key=str)

    assert norm(back.collect()) == norm(b.collect())


def test_page_files_round_trip(spark, odd, tmp_path):
    pages = load(spark, odd, "indicator_pages").collect()
    d = tmp_path / "pages"
    d.mkdir()
    for p in pages:
        (d / f"{p.page_id}.json").write_text(p.body, encoding="utf-8")
    back = flatten_pages(read_page_files(spark, str(d)))
    table = flatten_pages(load(spark, odd, "indicator_pages"))
    cols = ["measure", "position", "country_code", "country", "year", "value"]
    assert as_multiset(back.select(*cols).collect()) == as_multiset(table.select(*cols).collect())


def test_page_files_name_measures_by_indicator_id(spark, tmp_path):
    # Made-up answers in the API's form: one of records, one error.
    record = {"indicator": {"id": "SP.POP.TOTL"}, "country": {"id": "AL", "value": "Aland"}, "date": "2000", "value": 5}
    (tmp_path / "p1.json").write_text(json.dumps([{"page": 1, "per_page": 50}, [record]]))
    (tmp_path / "AG.LND.TOTL.K2-p1.json").write_text(json.dumps([{"message": [{"id": "120"}]}]))
    (tmp_path / "other.json").write_text(json.dumps([{"page": 1}, [record | {"indicator": {"id": "own_measure"}}]]))
    pages = read_page_files(spark, str(tmp_path))
    assert sorted(r.measure for r in pages.collect()) == ["area_km2", "own_measure", "population_total"]
    assert {(r.measure, r.value) for r in flatten_pages(pages).collect()} == {("population_total", 5.0), ("own_measure", 5.0)}


def test_headers_follow_the_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_text("année,pays\n2000,Élande\n", encoding="latin-1")
    df, _ = read_csv_folder(spark, str(tmp_path), required=["année"], encoding="ISO-8859-1")
    assert [(r["année"], r.pays) for r in df.collect()] == [("2000", "Élande")]


def test_unsupported_sheet_files_are_named(spark, tmp_path):
    from atlaspark.sources.files import read_sheet_files

    (tmp_path / "old.xls").write_bytes(b"\xd0\xcf\x11\xe0")
    with pytest.raises(Exception, match="old.xls"):
        read_sheet_files(spark, str(tmp_path)).collect()


def make_xlsx(path, sheets):
    """A minimal workbook with shared strings, inline strings, numbers and skipped cells."""
    import zipfile

    shared = []

    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if v.startswith("inline:"):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v[7:]}</t></is></c>'
        shared.append(v)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'

    parts = {}
    for n, (name, rows) in enumerate(sheets, start=1):
        xml_rows = []
        for r, row in rows.items():
            cells = "".join(cell(f"{chr(65 + c)}{r + 1}", v) for c, v in row.items())
            xml_rows.append(f'<row r="{r + 1}">{cells}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            + "".join(xml_rows) + "</sheetData></worksheet>"
        )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    parts["xl/workbook.xml"] = f"<workbook {ns}><sheets>" + "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>' for n, (name, _) in enumerate(sheets, start=1)
    ) + "</sheets></workbook>"
    parts["xl/_rels/workbook.xml.rels"] = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
        f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml" Type="x"/>' for n in range(1, len(sheets) + 1)
    ) + "</Relationships>"
    parts["xl/sharedStrings.xml"] = '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">' + "".join(
        f"<si><t>{s}</t></si>" for s in shared
    ) + "</sst>"
    with zipfile.ZipFile(path, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)


def test_sheet_files_csv_and_workbook(spark, tmp_path):
    from atlaspark.sources.files import read_sheet_files

    d = tmp_path / "raw"
    d.mkdir()
    # Made-up sheets: a preamble line, a header, year lines with gaps, a note.
    (d / "s.csv").write_text('Preamble note\nYear,Aland,"Bland, North"\n1990,1.5,\n1991.0,x,2\n', encoding="utf-8")
    make_xlsx(d / "w.xlsx", [
        ("Summary", {0: {0: "Only text"}}),
        ("Data", {0: {0: "Preamble"}, 2: {0: "Year", 1: "Aland", 3: "inline:Cland"}, 3: {0: 1990, 1: 2.5, 3: -1}}),
    ])
    got = sorted(
        (r.file_name.rsplit("/", 1)[1], r.sheet_name, r.line_no, list(r.cells))
        for r in read_sheet_files(spark, str(d)).collect()
    )
    assert got == [
        ("s.csv", None, 0, ["Preamble note"]),
        ("s.csv", None, 1, ["Year", "Aland", "Bland, North"]),
        ("s.csv", None, 2, ["1990", "1.5", ""]),
        ("s.csv", None, 3, ["1991.0", "x", "2"]),
        ("w.xlsx", "Data", 0, ["Preamble"]),
        ("w.xlsx", "Data", 1, []),
        ("w.xlsx", "Data", 2, ["Year", "Aland", "", "Cland"]),
        ("w.xlsx", "Data", 3, ["1990", "2.5", "", "-1"]),
        ("w.xlsx", "Summary", 0, ["Only text"]),
    ]


def test_empty_series_folder(spark, tmp_path):
    d = tmp_path / "empty"
    d.mkdir()
    df, skipped = read_csv_folder(spark, str(d), required=["year"])
    assert df is None and skipped == []
