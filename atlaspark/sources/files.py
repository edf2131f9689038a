"""Readers for files as they land, before they become tables.

* Series CSV folders: files of one producer may order columns differently,
  add columns or lack some.  Each file's header is found by a distributed
  read (the first line of its first split), files are grouped by header on
  the driver (a few layouts, not rows), each group is read with Spark's CSV
  reader and aligned by column name.
* Boundary GeoJSON: one feature per line (the distributed form, as written
  by the map export) or whole FeatureCollection files.
* Covariate API pages: one JSON answer per file.
* The published name-to-code CSV, whose names hold doubled quotes and commas.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Typed columns of a landed series file; every other column is read as text.
SERIES_TYPES = {"year": "int", "value": "double"}


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, header): the bytes of the first line of every text file under ``path``."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").cast("binary").alias("value"),
    )
    first = lines.filter(F.col("start") == 0).groupBy("file_path").agg(F.min_by("value", "_order").alias("header"))
    return first


def read_csv_folder(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    sep: str = ",",
    encoding: str = "utf-8",
    types: dict[str, str] | None = None,
) -> tuple[DataFrame | None, list[str]]:
    """All CSV files under ``path`` stacked by column name (absent columns
    null), with ``file_name``; files lacking a ``required`` column are left
    out and returned by name.  Returns (None, skipped) when nothing is read."""
    types = SERIES_TYPES if types is None else types
    layouts: dict[tuple[str, ...], list[str]] = {}
    # One row per file: the layouts are metadata, read on the driver.
    for row in file_headers(spark, path).collect():
        cols = tuple(next(csv.reader(io.StringIO(row["header"].decode(encoding, "replace").lstrip("﻿")), delimiter=sep)))
        layouts.setdefault(cols, []).append(row["file_path"])
    skipped: list[str] = []
    frames: list[DataFrame] = []
    for cols, paths in sorted(layouts.items()):
        if any(c not in cols for c in required):
            skipped += paths
            continue
        schema = StructType([StructField(c, StringType()) for c in cols])
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("sep", sep)
            .option("encoding", encoding)
            .option("escape", '"')
            .option("multiLine", False)
            .csv(sorted(paths))
        )
        typed = [
            (F.col(f"`{c}`").try_cast(types[c]) if c in types else F.col(f"`{c}`")).alias(c) for c in cols
        ]
        frames.append(df.select(F.col("_metadata.file_path").alias("file_name"), *typed))
    if not frames:
        return None, sorted(skipped)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out, sorted(skipped)


GEOMETRY_TEXT = StructType([StructField("type", StringType()), StructField("coordinates", StringType())])
FEATURE = StructType([
    StructField("id", StringType()),
    StructField("properties", StructType([
        StructField("name", StringType()),
        StructField("french_short", StringType()),
        StructField("iso_3166_1_alpha_2_codes", StringType()),
    ])),
    StructField("geometry", GEOMETRY_TEXT),
])


def read_geojson_boundaries(spark: SparkSession, path: str, one_feature_per_line: bool = True) -> DataFrame:
    """Boundary rows (feature_id, name, french_short, code, geometry with
    coordinates kept as GeoJSON text).  Feature-per-line files are split
    across tasks; a FeatureCollection file is parsed whole by one task, so
    large collections are best landed one feature per line."""
    if one_feature_per_line:
        feats = spark.read.schema(FEATURE).json(path)
    else:
        coll = StructType([StructField("features", ArrayType(FEATURE))])
        feats = spark.read.schema(coll).option("multiLine", True).json(path).select(F.inline("features"))
    return feats.select(
        F.col("id").try_cast("long").alias("feature_id"),
        "properties.name",
        "properties.french_short",
        "properties.iso_3166_1_alpha_2_codes",
        "geometry",
    )


# Measures by the ids that the indicator API gives them.
INDICATOR_MEASURES = {
    "SP.POP.TOTL": "population_total",
    "NY.GDP.MKTP.CD": "gdp_current_usd",
    "NY.GDP.PCAP.CD": "gdp_percapita_current_usd",
    "NY.GDP.MKTP.PP.CD": "gdp_ppp_current_intl",
    "NY.GDP.PCAP.PP.CD": "gdp_percapita_ppp_current_intl",
    "AG.LND.TOTL.K2": "area_km2",
}


def read_page_files(spark: SparkSession, path: str, measures: dict[str, str] | None = None) -> DataFrame:
    """Landed API answers, one JSON body per file, as the pages table:
    measure from the records' indicator id, page and per_page from the
    answer's header, fetched_at from the file's modification time, and a
    stable page_id from the file path.  ``measures`` names the measure of each
    indicator id (an id it lacks names itself); an answer without records, such
    as an error, takes the id that its file path holds, if any.  A page is
    bounded by the API's page size, so one file per task is fine."""
    measures = INDICATOR_MEASURES if measures is None else measures
    known = "|".join(re.escape(x) for x in sorted(measures, key=len, reverse=True))
    in_path = F.regexp_extract("_path", f"({known})", 1) if known else F.lit("")
    found = F.coalesce(F.get_json_object("body", "$[1][0].indicator.id"), F.nullif(in_path, F.lit("")))
    names = F.create_map(*[F.lit(x) for pair in measures.items() for x in pair]) if measures else None
    raw = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("value").alias("body"),
    )
    return raw.select(
        F.abs(F.xxhash64("_path")).alias("page_id"),
        (found if names is None else F.coalesce(F.try_element_at(names, found), found)).alias("measure"),
        F.get_json_object("body", "$[0].page").try_cast("int").alias("page"),
        F.get_json_object("body", "$[0].per_page").try_cast("int").alias("per_page"),
        F.col("_mtime").cast("timestamp_ntz").alias("fetched_at"),
        "body",
    )


def read_code_lookup_csv(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """The published name-to-code CSV, every field as text (codes keep their
    leading zeros and 'NA' stays a code).  Quotes are escaped by doubling."""
    schema = "country string, alpha2 string, alpha3 string, numeric string"
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("nullValue", None)
        .csv(path)
    )


# --- Sheets: CSV files and .xlsx workbooks to one row per physical line ----

SHEET_LINES_SCHEMA = "file_name string, sheet_name string, line_no int, cells array<string>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _csv_lines(data: bytes, encoding: str, sep: str):
    text = data.decode(encoding, errors="replace").lstrip("﻿")
    for i, row in enumerate(csv.reader(io.StringIO(text, newline=""), delimiter=sep)):
        yield None, i, row


def _xlsx_lines(data: bytes):
    import posixpath
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", _NS):
            target = targets[sheet.get(_REL)].lstrip("/")
            part = target if target.startswith("xl/") else posixpath.normpath(posixpath.join("xl", target))
            root = ET.fromstring(z.read(part))
            rows: dict[int, list[str]] = {}
            for row in root.iter(f"{{{_NS['m']}}}row"):
                r = int(row.get("r")) - 1
                cells: dict[int, str] = {}
                for pos, c in enumerate(row.findall("m:c", _NS)):
                    col = _column_index(c.get("r")) if c.get("r") else pos
                    kind = c.get("t")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    else:
                        v = c.find("m:v", _NS)
                        text = "" if v is None or v.text is None else v.text
                        if kind == "s" and text != "":
                            text = shared[int(text)]
                    cells[col] = text
                width = max(cells) + 1 if cells else 0
                rows[r] = [cells.get(i, "") for i in range(width)]
            last = max(rows) + 1 if rows else 0
            for i in range(last):
                yield sheet.get("name"), i, rows.get(i, [])


def read_sheet_files(spark: SparkSession, path: str, encoding: str = "utf-8", sep: str = ",") -> DataFrame:
    """Landed CSV files and .xlsx workbooks as sheet lines: (file_name,
    sheet_name, line_no, cells), every physical line of every sheet, blank
    lines and skipped cells kept as empty text.  Each file is decoded by one
    task (a sheet is bounded), files spread over the cluster.  A file of
    another type ends the job with an error that names it."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file_name"), "content")

    def decode(batches):
        import pandas as pd

        for pdf in batches:
            for name, content in zip(pdf["file_name"], pdf["content"]):
                kind = name.lower().rpartition(".")[2]
                if kind not in ("xlsx", "csv", "tsv", "txt"):
                    raise ValueError(f"neither a CSV file nor an .xlsx workbook: {name}")
                lines = _xlsx_lines(content) if kind == "xlsx" else _csv_lines(content, encoding, sep)
                rows = [(name, *line) for line in lines]
                yield pd.DataFrame(rows, columns=["file_name", "sheet_name", "line_no", "cells"])

    return files.mapInPandas(decode, SHEET_LINES_SCHEMA)
