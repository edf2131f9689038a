"""Code resolution, crosswalk decisions, sheets and exports on made-up tables."""

import datetime as dt
import json

from pyspark.sql import functions as F
from atlaspark.operators.geometry import geojson_feature

ENTRY = "entry_id long, kind string, country string, country_code string, entered_at timestamp_ntz"
LOOKUP = "country string, alpha2 string, alpha3 string, numeric string"


def t(day):
    return dt.datetime(2025, 1, day)


def sheet_tables(spark):
    # Made-up sheet: two preamble lines, a header with a blank and a repeated
    # name, year cells in several spellings, junk cells and a footer note.
    lines = [
        ("s.csv", None, 0, ["Emissions of made-up places"]),
        ("s.csv", None, 1, [""]),
        ("s.csv", None, 2, ["", "Aland", "", "Bland", "Aland"]),
        ("s.csv", None, 3, ["1990", "1.5", "x", "-2", "NaN"]),
        ("s.csv", None, 4, [" 1991.0 ", "..", "3e2"]),
        ("s.csv", None, 5, ["Note: provisional"]),
        ("other.csv", None, 3, ["1990", "9"]),
    ]
    specs = [(1, "s.csv", None, 2, "C", "I", "S", "tC", 1000.0)]
    return (
        spark.createDataFrame(lines, "file_name string, sheet_name string, line_no int, cells array<string>"),
        spark.createDataFrame(
            specs,
            "spec_id long, file_name string, sheet_name string, header_row int, category string, "
            "indicator string, source string, unit string, factor double",
        ),
    )


def test_geojson_feature_is_valid_json(spark):
    df = spark.createDataFrame(
        [(1, "Émile", "AA", 1.5, "x", ("Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]")), (2, "B", None, None, "y", None)],
        "feature_id long, name string, country_code string, z double, label string, "
        "geometry struct<type:string,coordinates:string>",
    )
    out = df.select(geojson_feature(F.col("feature_id"), F.struct("name", "country_code", "z", "label"), F.col("geometry")).alias("f"))
    feats = [json.loads(r.f) for r in out.collect()]
    assert feats[0]["geometry"]["coordinates"][0][1] == [1, 0] and feats[0]["properties"]["name"] == "Émile"
    assert feats[1]["geometry"] is None and feats[1]["properties"]["z"] is None and feats[1]["id"] == 2
