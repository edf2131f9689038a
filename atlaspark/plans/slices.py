"""Per-slice statistics over the facts of current series rows.

Facts are the current rows with a year and a non-blank code (code trimmed
and upper-cased, NaN as null).  A slice is (category, indicator, source,
year): the values one map compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.labels import even_ticks, scientific_label, symlog, tick_labels as label_ticks
from atlaspark.operators.ranges import RangeMode, bounds, spans_zero, value_stats, zero_position as zero_pos
from atlaspark.operators.scales import magnitude
from atlaspark.operators.windows import average_rank as rank_within, running_total
from atlaspark.sources.series import SERIES, SLICE, clean_facts, dealt_by, join_on
from atlaspark.sources.tables import load

# Facts of current rows, as SQL over the landed tables (DuckDB dialect).
FACTS_SQL = r"""
WITH latest AS (
  SELECT file_name, max(landed_at) AS landed_at FROM series_files GROUP BY file_name
), cur AS (
  SELECT s.* FROM series_files s JOIN latest l
    ON s.file_name = l.file_name AND s.landed_at = l.landed_at
), facts AS (
  SELECT file_name, year, country, unit, category, indicator, source,
         upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')) AS country_code,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM cur
  WHERE year IS NOT NULL
    AND regexp_replace(coalesce(country_code, ''), '^\s+|\s+$', '', 'g') <> ''
)
"""


def facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_facts(load(spark, base_dir, "series_files"))


def slice_stats(spark: SparkSession, base_dir: str, mode: RangeMode, unit: bool = False) -> DataFrame:
    return value_stats(facts(spark, base_dir), SLICE, "value", unit="unit" if unit else None, mode=mode)


def range_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest non-null value per slice, with their count."""
    s = slice_stats(spark, base_dir, RangeMode("raw"))
    return s.select(*SLICE, F.col("vmin").alias("lo"), F.col("vmax").alias("hi"), "n")


RANGE_RAW_SQL = FACTS_SQL + """
SELECT category, indicator, source, year, min(value) AS lo, max(value) AS hi, count(value) AS n
FROM facts GROUP BY ALL
"""


def range_quantile(spark: SparkSession, base_dir: str, p: float = 0.1) -> DataFrame:
    """Quantiles p and 1 - p per slice, linearly interpolated between order
    statistics (exact; the aggregation first counts each distinct value)."""
    mode = RangeMode.parse(f"q{p}")
    s = slice_stats(spark, base_dir, mode)
    return s.select(*SLICE, F.col("qlo").alias("lo"), F.col("qhi").alias("hi"), "n")


RANGE_QUANTILE_SQL = FACTS_SQL + """
SELECT category, indicator, source, year,
       quantile_cont(value, 0.1) AS lo, quantile_cont(value, 0.9) AS hi, count(value) AS n
FROM facts GROUP BY ALL
"""


def range_quantile_approx(spark: SparkSession, base_dir: str, p: float = 0.1, accuracy: int = 10000) -> DataFrame:
    """Approximate quantile bounds for very large slices: a mergeable sketch
    per slice (rank error at most n / accuracy), with an exact count."""
    RangeMode.parse(f"q{p}")
    q = F.percentile_approx("value", F.array(F.lit(p), F.lit(1.0 - p)), accuracy)
    s = facts(spark, base_dir).groupBy(*SLICE).agg(q.alias("q"), F.count("value").alias("n"))
    return s.select(*SLICE, F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"), "n")


def range_scaled(spark: SparkSession, base_dir: str, f: float = 0.8) -> DataFrame:
    """f × minimum and f × maximum per slice."""
    s = slice_stats(spark, base_dir, RangeMode("scaled", f))
    lo, hi = bounds(RangeMode("scaled", f))
    return s.select(*SLICE, lo.alias("lo"), hi.alias("hi"))


RANGE_SCALED_SQL = FACTS_SQL + """
SELECT category, indicator, source, year, 0.8 * min(value) AS lo, 0.8 * max(value) AS hi
FROM facts GROUP BY ALL
"""


def range_symmetric(spark: SparkSession, base_dir: str, mode: str = "raw") -> DataFrame:
    """Bounds [-b, b] with b the larger magnitude of the chosen range bounds."""
    m = RangeMode.parse(mode)
    lo, hi = bounds(m)
    s = slice_stats(spark, base_dir, m).withColumn("b", F.greatest(F.abs(lo), F.abs(hi)))
    return s.select(*SLICE, (-F.col("b")).alias("lo"), F.col("b").alias("hi"), "b")


RANGE_SYMMETRIC_SQL = FACTS_SQL + """
SELECT category, indicator, source, year,
       -greatest(abs(min(value)), abs(max(value))) AS lo,
       greatest(abs(min(value)), abs(max(value))) AS hi,
       greatest(abs(min(value)), abs(max(value))) AS b
FROM facts GROUP BY ALL
"""


def zero_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where zero sits in each slice's raw range, and whether the range spans it."""
    s = slice_stats(spark, base_dir, RangeMode("raw"))
    lo, hi = F.col("vmin"), F.col("vmax")
    return s.select(*SLICE, zero_pos(lo, hi).alias("zero_pos"), spans_zero(lo, hi).alias("spans_zero"))


ZERO_POSITION_SQL = FACTS_SQL + """
SELECT category, indicator, source, year,
       CASE WHEN max(value) = min(value) THEN 0.5
            ELSE abs(min(value) / nullif(max(value) - min(value), 0)) END AS zero_pos,
       min(value) <= 0 AND max(value) >= 0 AS spans_zero
FROM facts GROUP BY ALL
"""


def empty_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per slice: how many facts have a value, and whether none does."""
    s = facts(spark, base_dir).groupBy(*SLICE).agg(F.count("value").alias("n"))
    return s.withColumn("no_data", F.col("n") == 0)


EMPTY_SLICES_SQL = FACTS_SQL + """
SELECT category, indicator, source, year, count(value) AS n, count(value) = 0 AS no_data
FROM facts GROUP BY ALL
"""


def slice_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest non-null unit per slice and how many distinct units it mixes."""
    return facts(spark, base_dir).groupBy(*SLICE).agg(
        F.min("unit").alias("unit"), F.count_distinct("unit").alias("units")
    )


SLICE_UNITS_SQL = FACTS_SQL + """
SELECT category, indicator, source, year, min(unit) AS unit, count(DISTINCT unit) AS units
FROM facts GROUP BY ALL
"""


def average_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ascending rank of each value in its slice, with the slice's
    lowest and highest rank."""
    ranked = rank_within(facts(spark, base_dir), "value", SLICE)
    from pyspark.sql import Window

    w = Window.partitionBy(*SLICE)
    return ranked.select(
        *SLICE, "country_code", "country", "value", "rank",
        F.min("rank").over(w).alias("rank_min"), F.max("rank").over(w).alias("rank_max"),
    )


AVERAGE_RANK_SQL = FACTS_SQL + """
, ranked AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN
      (rank() OVER (PARTITION BY category, indicator, source, year ORDER BY value ASC NULLS LAST))
      + (count(value) OVER (PARTITION BY category, indicator, source, year, value) - 1) / 2.0 END AS rank
  FROM facts
)
SELECT category, indicator, source, year, country_code, country, value, rank,
       min(rank) OVER (PARTITION BY category, indicator, source, year) AS rank_min,
       max(rank) OVER (PARTITION BY category, indicator, source, year) AS rank_max
FROM ranked
"""


def cumulative_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total per series and entity code, by year then name then value."""
    f = facts(spark, base_dir)
    cum = running_total(
        "value",
        [*SERIES, "country_code"],
        [F.col(c).asc_nulls_last() for c in ["year", "country", "value", "unit", "file_name"]],
    )
    return f.select(*SERIES, "country_code", "year", "country", "value", cum.alias("cumulative"))


CUMULATIVE_SUM_SQL = FACTS_SQL + """
SELECT category, indicator, source, country_code, year, country, value,
       CASE WHEN value IS NOT NULL THEN sum(value) OVER (
         PARTITION BY category, indicator, source, country_code
         ORDER BY year, country NULLS LAST, value NULLS LAST, unit NULLS LAST, file_name NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative
FROM facts
"""


def magnitude_stats(spark: SparkSession, base_dir: str, mode: str, scale: str) -> DataFrame:
    """Per slice: m, prefix, zmin, zmax and the prefixed unit."""
    if scale not in ("absolute", "relative"):
        raise ValueError(f"unknown scale: {scale!r}")
    m_ = RangeMode.parse(mode)
    lo, hi = bounds(m_)
    s = slice_stats(spark, base_dir, m_, unit=True).withColumn("lo", lo).withColumn("hi", hi)
    s = s.withColumn("b", F.greatest(F.abs("lo"), F.abs("hi")))
    m, prefix = magnitude(F.col("b"))
    s = s.withColumn("m", m).withColumn("prefix", prefix)
    if scale == "absolute":
        zmin, zmax = -F.col("b") / F.col("m"), F.col("b") / F.col("m")
    else:
        zmin, zmax = F.col("lo") / F.col("m"), F.col("hi") / F.col("m")
    return s.select(
        *SLICE, "m", "prefix", zmin.alias("zmin"), zmax.alias("zmax"),
        F.concat("prefix", "unit").alias("unit"), "n",
    )


def magnitude_scale(spark: SparkSession, base_dir: str, mode: str = "raw", scale: str = "relative") -> DataFrame:
    """Values and bounds divided by a thousand, million or billion when the
    slice's larger bound magnitude reaches it, with the unit prefixed."""
    stats = magnitude_stats(spark, base_dir, mode, scale)
    f = facts(spark, base_dir).select(*SLICE, "country_code", "value")
    out = join_on(f, stats, SLICE, "left")
    return out.select(
        *SLICE, "country_code", "value", (F.col("value") / F.col("m")).alias("z"),
        "m", "prefix", "zmin", "zmax", "unit",
    )


MAGNITUDE_SCALE_SQL = FACTS_SQL + """
, st AS (
  SELECT category, indicator, source, year, min(value) AS lo, max(value) AS hi, min(unit) AS unit,
         greatest(abs(min(value)), abs(max(value))) AS b
  FROM facts GROUP BY ALL
), mm AS (
  SELECT *, CASE WHEN b >= 1e9 THEN 1e9 WHEN b >= 1e6 THEN 1e6 WHEN b >= 1e3 THEN 1e3 ELSE 1.0 END AS m,
         CASE WHEN b >= 1e9 THEN 'G' WHEN b >= 1e6 THEN 'M' WHEN b >= 1e3 THEN 'k' ELSE '' END AS prefix
  FROM st
)
SELECT f.category, f.indicator, f.source, f.year, f.country_code, f.value, f.value / mm.m AS z, mm.m, mm.prefix,
       mm.lo / mm.m AS zmin, mm.hi / mm.m AS zmax, mm.prefix || mm.unit AS unit
FROM facts f JOIN mm
  ON f.category IS NOT DISTINCT FROM mm.category AND f.indicator IS NOT DISTINCT FROM mm.indicator
 AND f.source IS NOT DISTINCT FROM mm.source AND f.year = mm.year
"""


def scale_ticks(spark: SparkSession, base_dir: str, mode: str = "raw", scale: str = "relative") -> DataFrame:
    """Nine colour-bar ticks per slice; symmetric around zero for 'absolute'."""
    stats = magnitude_stats(spark, base_dir, mode, scale)
    empty = F.array().cast("array<double>")
    ticks = F.when(F.col("n") == 0, empty).otherwise(
        even_ticks(F.col("zmin"), F.col("zmax"), scale == "absolute")
    )
    return stats.select(*SLICE, ticks.alias("ticks"))


def tick_labels(spark: SparkSession, base_dir: str, mode: str = "raw", scale: str = "relative") -> DataFrame:
    """Text of each tick, with precision by magnitude."""
    t = scale_ticks(spark, base_dir, mode, scale)
    return t.select(*SLICE, label_ticks(F.col("ticks")).alias("tick_labels"))


def symlog_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symmetric logarithm of every fact value."""
    f = facts(spark, base_dir)
    return f.select(*SLICE, "country_code", "value", symlog("value").alias("symlog"))


SYMLOG_VALUES_SQL = FACTS_SQL + """
SELECT category, indicator, source, year, country_code, value,
       sign(value) * log10(abs(value) + 1) AS symlog
FROM facts
"""


def scientific_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each value as compact scientific text, or 'No data'."""
    f = facts(spark, base_dir)
    return f.select(*SLICE, "country_code", "value", scientific_label("value").alias("label"))


def slice_coverage_approx(spark: SparkSession, base_dir: str, sketch_bits: int = 16) -> DataFrame:
    """Estimated distinct entity codes with a value per slice (a HyperLogLog sketch,
    mergeable across partitions), with the exact row count."""
    f = facts(spark, base_dir)
    reporting = F.when(F.col("value").isNotNull(), F.col("country_code"))
    return f.groupBy(*SLICE).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(reporting, sketch_bits)), F.lit(0)).alias("entities"), F.count(F.lit(1)).alias("rows")
    )



def region_rollup_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, year, unit and country code that has regions (codes
    '<country>-<digits>'): the country's own value, the sum over its regions,
    how many region rows reported, and the gap between the two.

    Nearly every row has a key of its own, so sums made before rows are moved
    would hold as many keys as a file has rows."""
    series = load(spark, base_dir, "series_files")
    f = facts(spark, base_dir).filter(F.col("value").isNotNull())
    own = ~F.col("country_code").contains("-")
    rows = f.filter(F.col("country_code").rlike(r"^[^-]+(-\d+)?$")).select(
        *SLICE, "unit", F.substring_index("country_code", "-", 1).alias("country_code"),
        F.when(own, F.col("value")).alias("own"), F.when(~own, F.col("value")).alias("region"),
    )
    rows = dealt_by(rows, *SLICE, "country_code", table=series)
    sums = rows.groupBy(*SLICE, "unit", "country_code").agg(
        F.sum("own").alias("country_value"), F.sum("region").alias("regions_value"), F.count("region").alias("region_rows")
    )
    return sums.where("region_rows > 0").withColumn("gap", F.col("country_value") - F.col("regions_value"))


REGION_ROLLUP_GAPS_SQL = FACTS_SQL + r"""
, present AS (SELECT * FROM facts WHERE value IS NOT NULL)
, regions AS (
  SELECT category, indicator, source, year, unit, regexp_extract(country_code, '^([^-]+)-\d+$', 1) AS country_code,
         sum(value) AS regions_value, count(*) AS region_rows
  FROM present WHERE regexp_extract(country_code, '^([^-]+)-\d+$', 1) <> '' GROUP BY ALL
), countries AS (
  SELECT category, indicator, source, year, unit, country_code, sum(value) AS country_value
  FROM present WHERE NOT contains(country_code, '-') GROUP BY ALL
)
SELECT r.category, r.indicator, r.source, r.year, r.unit, r.country_code, c.country_value, r.regions_value, r.region_rows,
       c.country_value - r.regions_value AS gap
FROM regions r LEFT JOIN countries c
  ON r.category IS NOT DISTINCT FROM c.category AND r.indicator IS NOT DISTINCT FROM c.indicator
 AND r.source IS NOT DISTINCT FROM c.source AND r.year = c.year AND r.country_code = c.country_code
 AND r.unit IS NOT DISTINCT FROM c.unit
"""
