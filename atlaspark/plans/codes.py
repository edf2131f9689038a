"""Code assignment jobs: overrides, patches, resolution and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.text import is_blank, not_blank
from atlaspark.operators.codes import apply_overrides, apply_patches, clean_lookup, resolve_names
from atlaspark.operators.matching import _substrings
from atlaspark.sources.series import current_rows, data_names
from atlaspark.sources.sinks import published
from atlaspark.sources.tables import load


def _current(spark, base_dir):
    return current_rows(load(spark, base_dir, "series_files"))


def clean_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published name-to-code table with outer quotes stripped from names."""
    return clean_lookup(load(spark, base_dir, "code_lookup"))


CLEAN_CODE_LOOKUP_SQL = """
SELECT CASE WHEN length(country) >= 2 AND starts_with(country, '"') AND ends_with(country, '"')
            THEN substr(country, 2, length(country) - 2) ELSE country END AS country,
       alpha2, alpha3, numeric
FROM code_lookup
"""


def dedupe_code_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One entry per (kind, name): the latest by entered_at, then entry_id."""
    e = load(spark, base_dir, "code_entries")
    best = e.groupBy("kind", "country").agg(
        F.max_by(F.struct("country_code", "entry_id"), F.struct("entered_at", "entry_id")).alias("e")
    )
    return best.select("kind", "country", "e.country_code", "e.entry_id")


DEDUPE_CODE_ENTRIES_SQL = """
SELECT kind, country, arg_max(country_code, (entered_at, entry_id)) AS country_code,
       arg_max(entry_id, (entered_at, entry_id)) AS entry_id
FROM code_entries GROUP BY kind, country
"""


# Current rows and the latest usable manual entry of each kind (DuckDB dialect).
ENTRIES_SQL = r"""
WITH latest_landing AS (
  SELECT file_name, max(landed_at) AS landed_at FROM series_files GROUP BY file_name
), cur AS (
  SELECT s.* FROM series_files s JOIN latest_landing l
    ON s.file_name = l.file_name AND s.landed_at = l.landed_at
), usable AS (
  SELECT kind, country, regexp_replace(country_code, '^\s+|\s+$', '', 'g') AS code, entered_at, entry_id
  FROM code_entries WHERE regexp_replace(country_code, '^\s+|\s+$', '', 'g') <> ''
), ov AS (
  SELECT country, arg_max(upper(code), (entered_at, entry_id)) AS code FROM usable WHERE kind = 'override' GROUP BY country
), ans AS (
  SELECT country, arg_max(upper(code), (entered_at, entry_id)) AS code FROM usable WHERE kind = 'answer' GROUP BY country
), corr AS (
  SELECT country, arg_max(code, (entered_at, entry_id)) AS code FROM usable WHERE kind = 'correction' GROUP BY country
), lk AS (
  SELECT CASE WHEN length(country) >= 2 AND starts_with(country, '"') AND ends_with(country, '"')
              THEN substr(country, 2, length(country) - 2) ELSE country END AS country, min(alpha2) AS code
  FROM code_lookup GROUP BY 1
)
"""

OVERRIDE_CODES_SQL = ENTRIES_SQL + """
SELECT c.file_name, c.year, c.country, c.value, coalesce(ov.code, c.country_code) AS country_code,
       ov.code IS NOT NULL AS overridden
FROM cur c LEFT JOIN ov ON c.country = ov.country
"""

UNCODED_REPORT_SQL = ENTRIES_SQL + r"""
SELECT DISTINCT c.country FROM cur c LEFT JOIN ov ON c.country = ov.country
WHERE c.country IS NOT NULL
  AND regexp_replace(coalesce(coalesce(ov.code, c.country_code), ''), '^\s+|\s+$', '', 'g') = ''
ORDER BY c.country
"""

PATCH_MISSING_CODES_SQL = ENTRIES_SQL + r"""
, needing AS (
  SELECT DISTINCT file_name, country FROM cur
  WHERE regexp_replace(coalesce(country_code, ''), '^\s+|\s+$', '', 'g') = ''
), patches AS (
  SELECT n.file_name, n.country, corr.code FROM needing n JOIN corr ON n.country = corr.country
)
SELECT c.file_name, c.year, c.country, c.value, coalesce(p.code, c.country_code) AS country_code,
       p.code IS NOT NULL AS patched
FROM cur c LEFT JOIN patches p ON c.file_name = p.file_name AND c.country = p.country
"""

RESOLVE_MISSING_CODES_SQL = ENTRIES_SQL + r"""
, names AS (
  SELECT DISTINCT country FROM series_files
  WHERE country IS NOT NULL AND regexp_replace(coalesce(country_code, ''), '^\s+|\s+$', '', 'g') = ''
)
SELECT n.country, coalesce(ov.code, lk.code, ans.code) AS country_code,
       CASE WHEN ov.code IS NOT NULL THEN 'override' WHEN lk.code IS NOT NULL THEN 'lookup'
            WHEN ans.code IS NOT NULL THEN 'answer' END AS how
FROM names n LEFT JOIN ov ON n.country = ov.country LEFT JOIN lk ON n.country = lk.country
LEFT JOIN ans ON n.country = ans.country
"""


def override_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows with the manual override map applied (an override wins)."""
    rows = _current(spark, base_dir).select("file_name", "year", "country", "value", "country_code")
    out = apply_overrides(rows, load(spark, base_dir, "code_entries"))
    return out.select("file_name", "year", "country", "value", "country_code", "overridden")


def patch_missing_codes(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Fill missing codes from corrections, for every row of the name in that
    file, and write the patched series."""
    rows = _current(spark, base_dir).select("file_name", "year", "country", "value", "country_code")
    out = apply_patches(rows, load(spark, base_dir, "code_entries"))
    out = out.select("file_name", "year", "country", "value", "country_code", "patched")
    return published(spark, out, "patch_missing_codes", out_dir, overwrite=overwrite)


def unresolved_names(series: DataFrame) -> DataFrame:
    return series.filter(is_blank("country_code") & F.col("country").isNotNull()).select("country").distinct()


def resolve_missing_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A code for each uncoded name: override, else lookup, else typed answer."""
    names = unresolved_names(load(spark, base_dir, "series_files"))
    return resolve_names(names, load(spark, base_dir, "code_entries"), load(spark, base_dir, "code_lookup"))


def uncoded_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct names still without a code after overrides."""
    ov = override_codes(spark, base_dir)
    names = ov.filter(is_blank("country_code") & F.col("country").isNotNull()).select("country").distinct()
    return names.orderBy("country")


def name_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    """(name, side) for the full outer comparison of data and boundary names."""
    data = data_names(load(spark, base_dir, "series_files")).select(F.col("country").alias("name"), F.lit(True).alias("_d"))
    bnd = load(spark, base_dir, "boundaries").select("name").distinct().withColumn("_b", F.lit(True))
    j = data.join(bnd, "name", "full")
    side = F.when(F.col("_d") & F.col("_b"), "both").when(F.col("_d").isNotNull(), "left_only").otherwise("right_only")
    return j.select("name", side.alias("side"))


def reconcile_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every name on either side, tagged 'both', 'left_only' (data) or 'right_only'."""
    return name_sides(spark, base_dir)


def unmatched_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names found on one side only: 'data_only' or 'boundary_only'."""
    s = name_sides(spark, base_dir).filter(F.col("side") != "both")
    return s.select("name", F.when(F.col("side") == "left_only", "data_only").otherwise("boundary_only").alias("direction"))


NAMES_SQL = r"""
WITH d AS (SELECT DISTINCT country AS name FROM series_files
           WHERE regexp_replace(coalesce(country, ''), '^\s+|\s+$', '', 'g') <> ''),
b AS (SELECT DISTINCT name FROM boundaries)
"""

RECONCILE_NAMES_SQL = NAMES_SQL + """
SELECT coalesce(d.name, b.name) AS name,
       CASE WHEN d.name IS NOT NULL AND b.name IS NOT NULL THEN 'both'
            WHEN d.name IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM d FULL OUTER JOIN b ON d.name = b.name
"""

UNMATCHED_NAMES_SQL = NAMES_SQL + """
SELECT name, 'data_only' AS direction FROM d WHERE name NOT IN (SELECT name FROM b)
UNION ALL
SELECT name, 'boundary_only' FROM b WHERE name NOT IN (SELECT name FROM d)
"""


def match_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of coding coverage counts."""
    cur = _current(spark, base_dir)
    ov = override_codes(spark, base_dir)
    un = unmatched_names(spark, base_dir)
    a = cur.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_blank("country_code")).alias("uncoded_before"),
        F.count_distinct(F.when(not_blank("country"), F.col("country"))).alias("names"),
    )
    b = ov.agg(F.count_if(is_blank("country_code")).alias("uncoded_after"))
    c = un.agg(
        F.count_if(F.col("direction") == "data_only").alias("data_only_names"),
        F.count_if(F.col("direction") == "boundary_only").alias("boundary_only_names"),
    )
    k = F.lit(1).alias("_k")
    out = a.select("*", k).join(b.select("*", k), "_k").join(c.select("*", k), "_k")
    return out.select(
        "rows", "uncoded_before", "uncoded_after", "data_only_names", "boundary_only_names", "names"
    )


def attach_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows with the crosswalk code of their exact name (one row per
    matching boundary; a null code when none matches)."""
    from atlaspark.plans.matching import boundary_crosswalk

    cw = boundary_crosswalk(spark, base_dir).select("country", F.col("country_code").alias("code"))
    rows = _current(spark, base_dir).select(
        "file_name", "year", "country", "value", F.col("country_code").alias("original_code")
    )
    return rows.join(cw, "country", "left").select("file_name", "year", "country", "value", "original_code", "code")


def suggest_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For names nothing resolves, crosswalk names containing them (ignoring
    case), with their codes."""
    from atlaspark.plans.matching import boundary_crosswalk

    res = resolve_missing_codes(spark, base_dir)
    names = res.filter(F.col("how").isNull() & not_blank("country")).select(
        F.col("country").alias("name"), F.lower("country").alias("nl")
    )
    cw = boundary_crosswalk(spark, base_dir).select(
        F.col("country").alias("suggestion"), "country_code", F.lower("country").alias("cl")
    )
    lens = names.select(F.length("nl").alias("sublen")).distinct()
    subs = _substrings(cw, "cl", lens)
    hits = subs.join(names, subs["sub"] == names["nl"])
    return hits.select("name", "suggestion", "country_code").distinct()
