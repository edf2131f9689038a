"""Consolidated and normalized fact tables.

The consolidated table stacks the current content of every landed series
file and emits each row twice: as ``Annual`` with its value and as
``Cumulative`` with the running total of its entity within its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlaspark.functions.text import nan_to_null, normalize_code
from atlaspark.operators.panel import NORM_SPECS, NormSpec, denominator_columns, normalized_columns, with_denominators
from atlaspark.operators.windows import running_total
from atlaspark.plans.panel import PANEL_SQL, panel_values
from atlaspark.session import run_folder
from atlaspark.sources.series import SERIES, dealt_by, without_landings
from atlaspark.sources.sinks import published, write_parquet
from atlaspark.sources.tables import load

FACT_COLUMNS = ["file_name", "year", "country", "value", "unit", "category", "indicator", "source", "country_code"]
REQUIRED = ["year", "value", "country_code"]
# Running totals follow year, then name, then value (nulls last); the other
# columns only break ties between otherwise equal rows, for repeatable output.
TIE_ORDER = ["year", "country", "value", "unit", "category", "indicator", "source"]


def landing_states(series: DataFrame) -> DataFrame:
    """Per landing: whether it is the ``latest`` of its file, and ``complete``: it
    carries each required column (a column null on every row is taken as
    absent; NaN values and blank codes are there)."""
    per_landing = series.groupBy("file_name", "landed_at").agg(
        F.count("year").alias("n_year"),
        F.count("value").alias("n_value"),
        F.count("country_code").alias("n_code"),
    )
    latest = F.col("landed_at") == F.max("landed_at").over(Window.partitionBy("file_name"))
    complete = (F.col("n_year") > 0) & (F.col("n_value") > 0) & (F.col("n_code") > 0)
    return per_landing.select("file_name", "landed_at", latest.alias("latest"), complete.alias("complete"))


def fact_rows(series: DataFrame) -> DataFrame:
    """Rows that become facts (current landing of complete files, with a
    year), before running totals: enough to list slices."""
    return without_landings(series, landing_states(series).filter("NOT (latest AND complete)")).filter(F.col("year").isNotNull())


def with_totals(series: DataFrame) -> DataFrame:
    """Fact rows with the running total of their entity within their file as ``_cum``."""
    rows = fact_rows(series).withColumn("country_code", normalize_code("country_code")).withColumn("value", nan_to_null("value"))
    # Rows without a code get no running total, so they need not share one
    # window partition: a hash of the row spreads them (a file with many
    # uncoded rows would otherwise form a single hot partition).
    spread = F.when(F.col("country_code").isNull(), F.xxhash64(*TIE_ORDER, "file_name"))
    cum = running_total(
        "value",
        ["file_name", "country_code", "_spread"],
        [F.col(c).asc_nulls_last() for c in TIE_ORDER],
        mask=F.col("country_code").isNotNull(),
    )
    rows = dealt_by(rows.withColumn("_spread", spread), "file_name", "country_code", "_spread", table=series)
    return rows.withColumn("_cum", cum).drop("_spread")


def both_types(rows: DataFrame, extra: Sequence[str] = (), columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Each row as Annual with its ``value``, and as Cumulative with its total ``_cum``."""
    both = F.array(
        F.struct(F.lit("Annual").alias("type"), F.col("value").alias("v")),
        F.struct(F.lit("Cumulative").alias("type"), F.col("_cum").alias("v")),
    )
    facts = rows.select(*[c for c in columns if c != "value"], *extra, F.inline(both))
    return facts.select(*[F.col("v").alias("value") if c == "value" else F.col(c) for c in columns], "type", *extra)


def consolidate(series: DataFrame, keep_landing: bool = False) -> tuple[DataFrame, DataFrame]:
    """(facts, skipped files).  With ``keep_landing`` the facts also carry ``landed_at``."""
    skipped = landing_states(series).filter("latest AND NOT complete").select("file_name", "landed_at")
    return both_types(with_totals(series), ["landed_at"] if keep_landing else []), skipped


# The consolidated fact table as SQL over the landed tables (DuckDB dialect).
CONSOLIDATED_SQL = r"""
WITH cf_landing AS (
  SELECT file_name, landed_at, count(year) AS n_year,
         count(value) AS n_value, count(country_code) AS n_code
  FROM series_files GROUP BY file_name, landed_at
), cf_latest AS (
  SELECT file_name, max(landed_at) AS landed_at, arg_max(n_year > 0 AND n_value > 0 AND n_code > 0, landed_at) AS ok
  FROM cf_landing GROUP BY file_name
), cf_rows AS (
  SELECT s.file_name, s.year, s.country, CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value,
         s.unit, s.category, s.indicator, s.source,
         nullif(upper(regexp_replace(s.country_code, '^\s+|\s+$', '', 'g')), '') AS country_code
  FROM series_files s JOIN cf_latest l ON s.file_name = l.file_name AND s.landed_at = l.landed_at
  WHERE l.ok AND s.year IS NOT NULL
), consolidated AS (
  SELECT file_name, year, country, value, unit, category, indicator, source, country_code, 'Annual' AS type
  FROM cf_rows
  UNION ALL
  SELECT file_name, year, country,
         CASE WHEN value IS NOT NULL AND country_code IS NOT NULL THEN sum(value) OVER (
           PARTITION BY file_name, country_code
           ORDER BY year, country NULLS LAST, value NULLS LAST, unit NULLS LAST, category NULLS LAST,
                    indicator NULLS LAST, source NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END,
         unit, category, indicator, source, country_code, 'Cumulative'
  FROM cf_rows
)
"""

CONSOLIDATE_SERIES_FOLDER_SQL = CONSOLIDATED_SQL + "SELECT * FROM consolidated"

DUPLICATE_FACT_KEYS_SQL = CONSOLIDATED_SQL + """
SELECT category, indicator, source, type, year, country_code,
       count(*) AS rows, count(DISTINCT value) AS values, count(DISTINCT file_name) AS files
FROM consolidated GROUP BY ALL HAVING count(*) > 1
"""

UNIT_LABELS_SQL = CONSOLIDATED_SQL + """
SELECT DISTINCT unit, type,
       CASE WHEN unit IS NULL THEN '' WHEN type = 'Annual' THEN unit || '/year' ELSE unit END AS label
FROM consolidated
"""

SERIES_COVERAGE_SQL = CONSOLIDATED_SQL + """
SELECT category, indicator, source, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN year END) AS years,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN country_code END) AS entities,
       count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS missing_values,
       count(*) FILTER (WHERE country_code IS NULL) AS missing_codes
FROM consolidated WHERE type = 'Annual' GROUP BY ALL
"""

FILTER_YEARS_SQL = CONSOLIDATED_SQL + "SELECT * FROM consolidated WHERE year IN (1990, 2000, 2010, 2020)"


# Normalized facts: the panel and consolidated facts joined, as SQL (DuckDB dialect).
NORMALIZED_SQL = PANEL_SQL + "," + CONSOLIDATED_SQL.replace("WITH", "", 1) + """
, normalized AS (
  SELECT f.*,
    f.value / nullif(p.area_km2 / 1.0, 0) AS value_norm_area, f.unit || '/km²' AS unit_norm_area,
    f.value / nullif(p.population_total / 10.0, 0) AS value_norm_population, f.unit || '/hab' AS unit_norm_population,
    f.value / nullif(p.gdp_current_usd / 1e6, 0) AS value_norm_gdp, f.unit || '/GDP M$' AS unit_norm_gdp,
    f.value / nullif(p.gdp_ppp_current_intl / 1e6, 0) AS value_norm_ppp, f.unit || '/GDP(PPP) M$' AS unit_norm_ppp,
    f.value / nullif(p.gdp_percapita / 1e3, 0) AS value_norm_gdp_hab, f.unit || '/k$/hab' AS unit_norm_gdp_hab,
    f.value / nullif(p.gdp_ppp_percapita / 1e3, 0) AS value_norm_ppp_hab, f.unit || '/k$(PPP)/hab' AS unit_norm_ppp_hab,
    f.value / nullif(p.population_density / 1.0, 0) AS value_norm_densite, f.unit || '/hab/km²' AS unit_norm_densite
  FROM consolidated f LEFT JOIN panel p ON f.country_code = p.country_code AND f.year = p.year
)
"""

BUILD_NORMALIZED_FACTS_SQL = NORMALIZED_SQL + "SELECT * FROM normalized"


def consolidated_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    facts, _ = consolidate(load(spark, base_dir, "series_files"))
    return facts


def series_facts(series: DataFrame, category: str, indicator: str, source: str) -> DataFrame:
    """Consolidated facts of only the files holding rows of one series.

    Facts of a file depend on that file alone, so restricting the input to
    those files (a semi-join on a small list) gives the same facts for the
    series while reading and sorting only its files."""
    files = series.filter(
        (F.col("category") == category) & (F.col("indicator") == indicator) & (F.col("source") == source)
    ).select("file_name").distinct()
    facts, _ = consolidate(series.join(files, "file_name", "left_semi"))
    return facts


def consolidate_series_folder(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write the consolidated fact table (sorted by slice so row-group
    statistics prune slice lookups) and a report of skipped files."""
    facts, skipped = consolidate(load(spark, base_dir, "series_files"))
    root = out_dir or run_folder(spark, "consolidate_series_folder")
    write_parquet(skipped, f"{root}/skipped_files", overwrite=overwrite)
    sorted_facts = facts.sortWithinPartitions(*SERIES, "type", "year")
    return published(spark, sorted_facts, "consolidate_series_folder", f"{root}/facts", overwrite=overwrite)


def normalized_rows(rows: DataFrame, specs: Sequence[NormSpec], columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Normalized facts of both types from rows with totals and denominators."""
    return normalized_columns(both_types(rows, denominator_columns(specs), columns), specs)


def normalized_facts(
    spark: SparkSession, base_dir: str, specs: Sequence[NormSpec] = NORM_SPECS, together: Sequence[str] = ()
) -> DataFrame:
    """Normalized facts of both types; those with the same columns ``together`` are in one partition."""
    series = load(spark, base_dir, "series_files")
    rows = with_denominators(with_totals(series).select(*FACT_COLUMNS, "_cum"), panel_values(spark, base_dir), specs)
    return normalized_rows(dealt_by(rows, *together, table=series) if together else rows, specs)


def by_slice(rows: DataFrame, specs: Sequence[NormSpec], columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Normalized facts in files sorted by slice.  Range partitioning splits a
    large series across files by year; rows are moved before each becomes two
    facts with a column pair per normalization."""
    rows = rows.repartitionByRange(*SERIES, "year")
    return normalized_rows(rows, specs, columns).sortWithinPartitions("type", *SERIES, "year")


def build_normalized_facts(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False,
    specs: Sequence[NormSpec] = NORM_SPECS,
) -> DataFrame:
    """Consolidated facts joined to the covariate panel with a normalized value
    and its unit for each of ``specs``, written as a table partitioned by type and
    sorted by slice, so map requests prune to the files and row groups of
    their slice."""
    rows = with_totals(load(spark, base_dir, "series_files")).select(*FACT_COLUMNS, "_cum")
    df = by_slice(with_denominators(rows, panel_values(spark, base_dir), specs), specs)
    return published(spark, df, "build_normalized_facts", out_dir, partition_by=["type"], overwrite=overwrite)


def filter_slice(
    spark: SparkSession,
    base_dir: str,
    category: str | None = None,
    indicator: str | None = None,
    source: str | None = None,
    type: str = "Annual",
    year: int | None = None,
    country_code: str | None = None,
) -> DataFrame:
    """Facts of one slice (exact, case-sensitive), optionally one entity.
    Unset series parts default to the first slice in sort order."""
    series = load(spark, base_dir, "series_files")
    category, indicator, source, year = default_slice(fact_rows(series), category, indicator, source, type, year)
    facts = series_facts(series, category, indicator, source)
    cond = (
        (F.col("category") == category)
        & (F.col("indicator") == indicator)
        & (F.col("source") == source)
        & (F.col("type") == type)
        & (F.col("year") == year)
    )
    if country_code is not None:
        cond = cond & (F.col("country_code") == country_code)
    return facts.filter(cond)


def default_slice(facts: DataFrame, category, indicator, source, type_, year):
    """Fill unset slice parts like a menu's first options: the smallest
    series (category, then indicator, then source) among facts of the type
    matching the given parts, and its latest year.  One small aggregate is
    read on the driver."""
    if None not in (category, indicator, source, year):
        return category, indicator, source, year
    df = facts.filter(F.col("type") == type_) if "type" in facts.columns else facts
    for name, val in (("category", category), ("indicator", indicator), ("source", source)):
        df = df.filter(F.col(name).isNotNull() if val is None else F.col(name) == val)
    row = df.groupBy(*SERIES).agg(F.max("year").alias("year")).orderBy(*SERIES).first()
    if row is None:
        return category, indicator, source, year
    if year is None:
        year = row["year"]
    return row["category"], row["indicator"], row["source"], year


def filter_years(spark: SparkSession, base_dir: str, years=(1990, 2000, 2010, 2020)) -> DataFrame:
    """Facts whose year is in ``years``; an empty list gives no rows."""
    facts = consolidated_facts(spark, base_dir)
    years = sorted({int(y) for y in years})
    if not years:
        return facts.limit(0)
    return facts.filter(F.col("year").isin(years))


def duplicate_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys occurring more than once, with row, value and file counts."""
    key = ["category", "indicator", "source", "year", "country_code"]
    # Both types repeat the same keys, so only rows of repeated ones become facts.
    series = load(spark, base_dir, "series_files")
    rows = with_totals(series).select(*key, "file_name", "value", "_cum")
    repeated = dealt_by(rows, *key, table=series).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key))).filter("_n > 1")
    return both_types(repeated, columns=[*key, "file_name", "value"]).groupBy(*key[:3], "type", *key[3:]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("value").alias("values"),
        F.count_distinct("file_name").alias("files"),
    )


def unit_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display unit of every (unit, type) pair of the facts."""
    from atlaspark.functions.labels import unit_label

    units = fact_rows(load(spark, base_dir, "series_files")).select("unit").distinct()
    pairs = units.select("unit", F.explode(F.array(F.lit("Annual"), F.lit("Cumulative"))).alias("type"))
    return pairs.withColumn("label", unit_label("unit", "type"))
