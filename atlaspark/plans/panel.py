"""Covariate pages → dense entity-by-year panel, and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.operators.panel import (
    MEASURES,
    RATIOS,
    assemble_panel,
    fill_gaps,
    measure_values,
    dense_grid as grid_of,
    entity_names,
    flatten_pages,
    page_counts,
    page_problem,
    with_ratios,
)
from atlaspark.session import run_folder
from atlaspark.sources.files import INDICATOR_MEASURES
from atlaspark.sources.sinks import published, write_csv
from atlaspark.sources.tables import load


def page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of all pages.  Pages are dealt out before they are parsed: they compress so
    well that a single part of a file holds more text than one task should parse."""
    return flatten_pages(load(spark, base_dir, "indicator_pages").repartition("page_id"))


def flatten_indicator_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every counted page."""
    return page_records(spark, base_dir).drop("fetched_at")


def entity_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (code, name) pairs with a code, over all measures."""
    return (
        page_records(spark, base_dir)
        .filter(F.col("country_code").isNotNull())
        .select("country_code", "country")
        .distinct()
    )


def dense_grid(spark: SparkSession, base_dir: str, start: int = 1850, end: int = 2025) -> DataFrame:
    """Every entity × year of [start, end], the entity named by its smallest name."""
    return grid_of(entity_names(page_records(spark, base_dir)), start, end)


def panel_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and ratios of the cells that have records (for joins from facts)."""
    return measure_values(page_records(spark, base_dir))


def covariate_panel(spark: SparkSession, base_dir: str, start: int = 1850, end: int = 2025) -> DataFrame:
    return assemble_panel(page_records(spark, base_dir), start, end)


def build_covariate_panel(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Dense panel with the six measures, missing flags and ratios, written
    sorted by entity and year; error and empty pages add nothing."""
    panel = covariate_panel(spark, base_dir).sortWithinPartitions("country_code", "year")
    return published(spark, panel, "build_covariate_panel", out_dir, overwrite=overwrite)


def fill_covariate_gaps(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """The dense panel with gaps between known years filled and marked, and the
    ratios of the filled values, so that more facts find a denominator.  Pages
    that name their measure by its indicator id count under the measure's name."""
    names = F.create_map(*[F.lit(x) for pair in INDICATOR_MEASURES.items() for x in pair])
    records = page_records(spark, base_dir).withColumn("measure", F.coalesce(F.try_element_at(names, "measure"), "measure"))
    panel = fill_gaps(assemble_panel(records).select("country_code", "year", "country", *MEASURES))
    out = with_ratios(panel).select("country_code", "year", "country", *MEASURES, *[f"filled_{m}" for m in MEASURES], *RATIOS)
    return published(spark, out, "fill_covariate_gaps", out_dir, overwrite=overwrite)


def panel_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure and year: entities in the panel, how many lack the measure, and the share."""
    panel = covariate_panel(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("entities")]
    aggs += [F.count_if(F.col(f"missing_{m}")).alias(m) for m in MEASURES]
    per_year = panel.groupBy("year").agg(*aggs)
    long = per_year.unpivot(["year", "entities"], MEASURES, "measure", "missing")
    return long.select(
        "measure",
        "year",
        "entities",
        F.col("missing").cast("long").alias("missing"),
        (F.col("missing") / F.col("entities")).alias("share"),
    )


def export_panel_csv(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Publish the panel as CSV with a header, rows ordered by code then year;
    ``overwrite`` replaces an existing target folder.

    The global sort range-partitions the rows, so part files are in order."""
    panel = covariate_panel(spark, base_dir)
    path = out_dir or run_folder(spark, "export_panel_csv")
    write_csv(panel.orderBy("country_code", "year"), path, overwrite)
    back = spark.read.schema(panel.schema).option("header", True).option("escape", '"').csv(path)
    return back.orderBy("country_code", "year")


def page_error_report(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Pages that carry no records, with the reason and whether a later
    fetch of the same measure and page number counted.  Written as a
    quarantine table."""
    pages = load(spark, base_dir, "indicator_pages").select(
        "page_id", "measure", "page", "fetched_at", page_problem("body").alias("reason"), page_counts("body").alias("ok")
    )
    bad = pages.filter(F.col("reason").isNotNull())
    good_last = pages.filter("ok").groupBy("measure", "page").agg(F.max("fetched_at").alias("last_ok"))
    report = bad.join(good_last, ["measure", "page"], "left").select(
        "page_id",
        "measure",
        "page",
        "fetched_at",
        "reason",
        F.coalesce(F.col("last_ok") > F.col("fetched_at"), F.lit(False)).alias("refetched"),
    )
    return published(spark, report, "page_error_report", out_dir, overwrite=overwrite)


# Records of counted pages, as SQL over the landed pages (DuckDB dialect).
PAGE_RECORDS_SQL = r"""
WITH counted AS (
  SELECT page_id, measure, fetched_at, json_extract(body, '$[1]') AS recs
  FROM indicator_pages
  WHERE CASE WHEN json_valid(body) THEN json_type(body, '$[1]') END = 'ARRAY'
), unnested AS (
  SELECT page_id, measure, fetched_at,
         unnest(from_json(recs, '["JSON"]')) AS rec,
         unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS position
  FROM counted
), records AS (
  SELECT page_id, CAST(position AS INTEGER) AS position, measure,
         json_extract_string(rec, '$.country.id') AS country_code,
         json_extract_string(rec, '$.country.value') AS country,
         CAST(trunc(TRY_CAST(json_extract_string(rec, '$.date') AS DOUBLE)) AS INTEGER) AS year,
         TRY_CAST(json_extract_string(rec, '$.value') AS DOUBLE) AS value,
         fetched_at
  FROM unnested
)
"""

FLATTEN_INDICATOR_PAGES_SQL = PAGE_RECORDS_SQL + """
SELECT page_id, position, measure, country_code, country, year, value FROM records
"""

ENTITY_UNIVERSE_SQL = PAGE_RECORDS_SQL + """
SELECT DISTINCT country_code, country FROM records WHERE country_code IS NOT NULL
"""

DENSE_GRID_SQL = PAGE_RECORDS_SQL + """
, entities AS (SELECT country_code, min(country) AS country FROM records WHERE country_code IS NOT NULL GROUP BY 1)
SELECT e.country_code, CAST(y.year AS INTEGER) AS year, e.country FROM entities e, range(1850, 2026) y(year)
"""

PANEL_SQL = PAGE_RECORDS_SQL + """
, latest AS (
  SELECT measure, country_code, year, arg_max({'v': value}, (fetched_at, page_id, position)).v AS value
  FROM records WHERE country_code IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), entities AS (
  SELECT country_code, min(country) AS country FROM records WHERE country_code IS NOT NULL GROUP BY 1
), grid AS (
  SELECT e.country_code, CAST(y.year AS INTEGER) AS year, e.country FROM entities e, range(1850, 2026) y(year)
), wide AS (
  SELECT g.country_code, g.year, g.country,
    max(CASE WHEN measure = 'population_total' THEN value END) AS population_total,
    max(CASE WHEN measure = 'gdp_current_usd' THEN value END) AS gdp_current_usd,
    max(CASE WHEN measure = 'gdp_percapita_current_usd' THEN value END) AS gdp_percapita_current_usd,
    max(CASE WHEN measure = 'gdp_ppp_current_intl' THEN value END) AS gdp_ppp_current_intl,
    max(CASE WHEN measure = 'gdp_percapita_ppp_current_intl' THEN value END) AS gdp_percapita_ppp_current_intl,
    max(CASE WHEN measure = 'area_km2' THEN value END) AS area_km2
  FROM grid g LEFT JOIN latest l ON g.country_code = l.country_code AND g.year = l.year
  GROUP BY g.country_code, g.year, g.country
), panel AS (
  SELECT *,
    population_total IS NULL AS missing_population_total,
    gdp_current_usd IS NULL AS missing_gdp_current_usd,
    gdp_percapita_current_usd IS NULL AS missing_gdp_percapita_current_usd,
    gdp_ppp_current_intl IS NULL AS missing_gdp_ppp_current_intl,
    gdp_percapita_ppp_current_intl IS NULL AS missing_gdp_percapita_ppp_current_intl,
    area_km2 IS NULL AS missing_area_km2,
    gdp_current_usd / nullif(population_total, 0) AS gdp_percapita,
    gdp_ppp_current_intl / nullif(population_total, 0) AS gdp_ppp_percapita,
    population_total / nullif(area_km2, 0) AS population_density
  FROM wide
)
"""

BUILD_COVARIATE_PANEL_SQL = PANEL_SQL + "SELECT * FROM panel"

PANEL_GAP_REPORT_SQL = PANEL_SQL + """
, long AS (
  UNPIVOT (SELECT year, missing_population_total AS population_total, missing_gdp_current_usd AS gdp_current_usd,
                  missing_gdp_percapita_current_usd AS gdp_percapita_current_usd,
                  missing_gdp_ppp_current_intl AS gdp_ppp_current_intl,
                  missing_gdp_percapita_ppp_current_intl AS gdp_percapita_ppp_current_intl,
                  missing_area_km2 AS area_km2 FROM panel)
  ON COLUMNS(* EXCLUDE (year)) INTO NAME measure VALUE missing
)
SELECT measure, year, count(*) AS entities, count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE missing) / count(*) AS share
FROM long GROUP BY measure, year
"""


PAGE_ERROR_REPORT_SQL = r"""
WITH typed AS (
  SELECT page_id, measure, page, fetched_at,
    CASE WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) <> 'ARRAY' OR json_array_length(body) < 2 THEN 'error'
         WHEN json_type(body, '$[1]') IS DISTINCT FROM 'ARRAY' THEN 'no_records' END AS reason
  FROM indicator_pages
)
SELECT b.page_id, b.measure, b.page, b.fetched_at, b.reason,
       EXISTS (SELECT 1 FROM typed g WHERE g.reason IS NULL AND g.measure = b.measure AND g.page = b.page
               AND g.fetched_at > b.fetched_at) AS refetched
FROM typed b WHERE b.reason IS NOT NULL
"""
