"""Menus, previews and profiles over the current series rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.text import is_blank, nan_to_null, normalize_code, slug_part
from atlaspark.operators.units import convert_units
from atlaspark.sources.series import SERIES, complete_rows, current_rows
from atlaspark.sources.sinks import published
from atlaspark.sources.tables import load

# Current rows of each landed file, as SQL (DuckDB dialect).
CURRENT_SQL = """
WITH latest AS (
  SELECT file_name, max(landed_at) AS landed_at FROM series_files GROUP BY file_name
), cur AS (
  SELECT s.* FROM series_files s JOIN latest l
    ON s.file_name = l.file_name AND s.landed_at = l.landed_at
)
"""


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_rows(load(spark, base_dir, "series_files"))


def union_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """All current rows of every file, stacked by name; absent columns stay null."""
    return current(spark, base_dir)


def dimension_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null categories, indicators, sources, years and names."""
    cur = current(spark, base_dir).select(
        "category", "indicator", "source", F.col("year").cast("string").alias("year"), "country"
    )
    long = cur.unpivot([], ["category", "indicator", "source", "year", "country"], "dimension", "value")
    return long.filter(F.col("value").isNotNull()).distinct()


DIMENSION_VALUES_SQL = CURRENT_SQL + """
SELECT DISTINCT dimension, value FROM (
  SELECT 'category' AS dimension, category AS value FROM cur
  UNION ALL SELECT 'indicator', indicator FROM cur
  UNION ALL SELECT 'source', source FROM cur
  UNION ALL SELECT 'year', CAST(year AS VARCHAR) FROM cur
  UNION ALL SELECT 'country', country FROM cur
) WHERE value IS NOT NULL
"""


def hierarchy(cur: DataFrame) -> DataFrame:
    def level(name: str, parent: str, child: str) -> DataFrame:
        return (
            cur.filter(F.col(parent).isNotNull() & F.col(child).isNotNull())
            .groupBy(F.col(parent).alias("parent"))
            .agg(F.array_sort(F.collect_set(child)).alias("children"))
            .select(F.lit(name).alias("level"), "parent", "children")
        )

    return level("category", "category", "indicator").unionByName(level("indicator", "indicator", "source"))


def dimension_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct indicators per category and sources per indicator."""
    return hierarchy(current(spark, base_dir))


def dependent_options(
    spark: SparkSession,
    base_dir: str,
    category: str | None = None,
    indicator: str | None = None,
    sources_by_category: bool = False,
) -> DataFrame:
    """Indicator options of a category and source options of an indicator,
    each with its first option as default (null for an unknown parent).
    Unset parents default to the first option of their menu."""
    cur = current(spark, base_dir)
    h = hierarchy(cur)
    if category is None:
        category = h.filter(F.col("level") == "category").agg(F.min("parent")).first()[0]
    if indicator is None:
        row = h.filter((F.col("level") == "category") & (F.col("parent") == category)).first()
        indicator = row["children"][0] if row and row["children"] else None
    ind = h.filter((F.col("level") == "category") & (F.col("parent") == F.lit(category))).select("children")
    if sources_by_category:
        src = (
            cur.filter((F.col("category") == F.lit(category)) & (F.col("indicator") == F.lit(indicator)))
            .filter(F.col("source").isNotNull())
            .agg(F.array_sort(F.collect_set("source")).alias("children"))
        )
    else:
        src = h.filter((F.col("level") == "indicator") & (F.col("parent") == F.lit(indicator))).select("children")

    def one(level: str, children: DataFrame) -> DataFrame:
        # A one-row frame whether or not the parent exists.
        opts = children.agg(F.first("children", ignorenulls=True).alias("options"))
        opts = opts.select(F.coalesce("options", F.array().cast("array<string>")).alias("options"))
        return opts.select(F.lit(level).alias("level"), "options", F.get(F.col("options"), 0).alias("default"))

    return one("indicator", ind).unionByName(one("source", src))


def year_axis(spark: SparkSession, base_dir: str, first_year: int = 1960) -> DataFrame:
    """Sorted distinct years with first and last flags and five-year marks."""
    years = current(spark, base_dir).select("year").filter(F.col("year").isNotNull()).distinct()
    bounds = years.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    out = years.withColumn("_k", F.lit(1)).join(bounds.withColumn("_k", F.lit(1)), "_k")
    return out.select(
        "year",
        (F.col("year") == F.col("lo")).alias("is_first"),
        (F.col("year") == F.col("hi")).alias("is_last"),
        ((F.col("year") % 5 == 0) & (F.col("year") >= first_year)).alias("mark"),
    ).orderBy("year")


YEAR_AXIS_SQL = CURRENT_SQL + """
, y AS (SELECT DISTINCT year FROM cur WHERE year IS NOT NULL)
SELECT year, year = (SELECT min(year) FROM y) AS is_first, year = (SELECT max(year) FROM y) AS is_last,
       year % 5 = 0 AND year >= 1960 AS mark
FROM y ORDER BY year
"""


def series_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-safe name per series from its category, indicator and source."""
    s = current(spark, base_dir).select(*SERIES).distinct()
    return s.withColumn("slug", F.concat_ws("_", *[slug_part(c) for c in SERIES]))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` current rows by file, name, year, value, unit and code (nulls first).
    The limit is the feature: a top-n sort keeps n rows per partition."""
    cols = ["file_name", "country", "year", "value", "unit", "country_code"]
    return current(spark, base_dir).select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


PREVIEW_ROWS_SQL = CURRENT_SQL + """
SELECT file_name, country, year, value, unit, country_code FROM cur
ORDER BY file_name NULLS FIRST, country NULLS FIRST, year NULLS FIRST, value NULLS FIRST,
         unit NULLS FIRST, country_code NULLS FIRST
LIMIT 5
"""

PROFILED = ["year", "country", "value", "unit", "category", "indicator", "source", "country_code", "note"]


def file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and present columns per current file, plus a grand total row."""
    cur = current(spark, base_dir)
    present = [F.max(F.col(c).isNotNull()).alias(f"_{c}") for c in PROFILED]
    per_file = cur.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("row_count"), *present)
    cols = F.filter(
        F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in PROFILED]), lambda x: x.isNotNull()
    )
    files = per_file.select("file_name", "landed_at", "row_count", cols.alias("columns"))
    total = cur.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast(files.schema["landed_at"].dataType).alias("landed_at"),
        "row_count",
        F.lit(None).cast("array<string>").alias("columns"),
    )
    return files.unionByName(total)


def missing_code_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows whose code is null, empty or white space."""
    cur = current(spark, base_dir)
    return cur.filter(is_blank("country_code")).select("file_name", "year", "country", "value", "country_code")


MISSING_CODE_ROWS_SQL = CURRENT_SQL + r"""
SELECT file_name, year, country, value, country_code FROM cur
WHERE regexp_replace(coalesce(country_code, ''), '^\s+|\s+$', '', 'g') = ''
"""


def keep_complete_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight canonical columns of current rows with no missing field."""
    return complete_rows(current(spark, base_dir))


KEEP_COMPLETE_SERIES_SQL = CURRENT_SQL + r"""
SELECT year, country, value, unit, category, indicator, source, country_code FROM cur
WHERE year IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  AND regexp_replace(coalesce(country, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(coalesce(unit, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(coalesce(category, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(coalesce(indicator, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(coalesce(source, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(coalesce(country_code, ''), '^\s+|\s+$', '', 'g') <> ''
"""


def unit_consistency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series whose current rows mix units: sorted units and their row counts."""
    per_unit = current(spark, base_dir).filter(F.col("unit").isNotNull()).groupBy(*SERIES, "unit").count()
    grouped = per_unit.groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.struct("unit", "count"))).alias("u"), F.count(F.lit(1)).alias("k")
    )
    return grouped.filter(F.col("k") >= 2).select(
        *SERIES, F.col("u.unit").alias("units"), F.col("u.count").alias("counts")
    )


def convert_series_units(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Apply per-series unit rules to current rows and write the converted
    series beside the input.  Rules match on the current unit and the input
    is never rewritten, so a rerun cannot convert twice."""
    cur = current(spark, base_dir).drop("note")
    converted = convert_units(cur, load(spark, base_dir, "unit_rules"))
    out = converted.select(
        "file_name", "landed_at", "year", "country", "value", "unit", *SERIES, "country_code", "rule_id"
    )
    return published(spark, out, "convert_series_units", out_dir, overwrite=overwrite)


def entity_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that carry more than one code in current rows (codes trimmed and
    upper-cased, blanks ignored): a wrong override, a typo or two places
    sharing a name, which silently splits or merges a map's entities."""
    from atlaspark.functions.text import normalize_code

    cur = current(spark, base_dir).select("country", "file_name", normalize_code("country_code").alias("code"))
    per = cur.filter(F.col("country").isNotNull() & F.col("code").isNotNull()).groupBy("country", "code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    grouped = per.groupBy("country").agg(F.array_sort(F.collect_list(F.struct("code", "rows"))).alias("c"))
    return grouped.filter(F.size("c") >= 2).select(
        "country", F.col("c.code").alias("codes"), F.col("c.rows").alias("rows")
    )


ENTITY_CODE_CONFLICTS_SQL = CURRENT_SQL + r"""
, per AS (
  SELECT country, nullif(upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')), '') AS code, count(*) AS rows
  FROM cur GROUP BY ALL
)
SELECT country, list(code ORDER BY code) AS codes, list(rows ORDER BY code) AS rows
FROM per WHERE country IS NOT NULL AND code IS NOT NULL
GROUP BY country HAVING count(*) >= 2
"""


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series of the annual facts: first and last year, number of years
    and entity codes with a value, rows, and rows lacking a value or code."""
    from atlaspark.plans.facts import fact_rows

    annual = fact_rows(load(spark, base_dir, "series_files"))
    annual = annual.withColumn("country_code", normalize_code("country_code")).withColumn("value", nan_to_null("value"))
    has = F.col("value").isNotNull()
    return annual.groupBy(*SERIES).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct(F.when(has, F.col("year"))).alias("years"),
        F.count_distinct(F.when(has, F.col("country_code"))).alias("entities"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has).alias("missing_values"),
        F.count_if(F.col("country_code").isNull()).alias("missing_codes"),
    )


SERIES_SLUGS_SQL = CURRENT_SQL + r"""
SELECT DISTINCT category, indicator, source,
  regexp_replace(regexp_replace(coalesce(category, 'unknown'), '\s+', '_', 'g'), '[^\pL\pN_-]', '', 'g') || '_' ||
  regexp_replace(regexp_replace(coalesce(indicator, 'unknown'), '\s+', '_', 'g'), '[^\pL\pN_-]', '', 'g') || '_' ||
  regexp_replace(regexp_replace(coalesce(source, 'unknown'), '\s+', '_', 'g'), '[^\pL\pN_-]', '', 'g') AS slug
FROM cur
"""

DIMENSION_HIERARCHY_SQL = CURRENT_SQL + """
SELECT 'category' AS level, category AS parent, list_sort(list(DISTINCT indicator)) AS children
FROM cur WHERE category IS NOT NULL AND indicator IS NOT NULL GROUP BY category
UNION ALL
SELECT 'indicator', indicator, list_sort(list(DISTINCT source))
FROM cur WHERE indicator IS NOT NULL AND source IS NOT NULL GROUP BY indicator
"""

FILE_PROFILE_SQL = CURRENT_SQL + """
SELECT file_name, landed_at, count(*) AS row_count,
  list_filter([
    CASE WHEN count(year) > 0 THEN 'year' END, CASE WHEN count(country) > 0 THEN 'country' END,
    CASE WHEN count(value) > 0 THEN 'value' END, CASE WHEN count(unit) > 0 THEN 'unit' END,
    CASE WHEN count(category) > 0 THEN 'category' END, CASE WHEN count(indicator) > 0 THEN 'indicator' END,
    CASE WHEN count(source) > 0 THEN 'source' END, CASE WHEN count(country_code) > 0 THEN 'country_code' END,
    CASE WHEN count(note) > 0 THEN 'note' END], lambda x: x IS NOT NULL) AS columns
FROM cur GROUP BY file_name, landed_at
UNION ALL
SELECT NULL, NULL, count(*), NULL FROM cur
"""

UNIT_CONSISTENCY_REPORT_SQL = CURRENT_SQL + """
, per AS (SELECT category, indicator, source, unit, count(*) AS n FROM cur WHERE unit IS NOT NULL GROUP BY ALL)
SELECT category, indicator, source, list(unit ORDER BY unit) AS units, list(n ORDER BY unit) AS counts
FROM per GROUP BY category, indicator, source HAVING count(*) >= 2
"""

CONVERT_SERIES_UNITS_SQL = CURRENT_SQL + r"""
, best AS (
  SELECT category, indicator, source, from_unit, max(rule_id) AS rule_id FROM unit_rules
  WHERE regexp_replace(to_unit, '^\s+|\s+$', '', 'g') <> '' GROUP BY ALL
), rules AS (SELECT r.* FROM unit_rules r JOIN best b USING (rule_id))
SELECT c.file_name, c.landed_at, c.year, c.country,
       CASE WHEN r.rule_id IS NULL THEN c.value ELSE c.value * r.factor END AS value,
       CASE WHEN r.rule_id IS NULL THEN c.unit ELSE r.to_unit END AS unit,
       c.category, c.indicator, c.source, c.country_code, r.rule_id
FROM cur c LEFT JOIN rules r
  ON c.category = r.category AND c.indicator = r.indicator AND c.source = r.source AND c.unit = r.from_unit
"""
