"""Analyses of yearly values: trends, causes of change, sources, inequality, gaps.

All start from the same table: one value per series, unit, entity code and
year, the mean of the distinct values reported for it, so that repeated rows
and double landings change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from atlaspark.functions.text import finite_or_null, normalize_code
from atlaspark.operators.units import convert_units
from atlaspark.plans.panel import panel_values
from atlaspark.sources.series import SERIES, current_rows, dealt_by
from atlaspark.sources.sinks import published
from atlaspark.sources.tables import load

#: What one line of a chart shows: a series in one unit for one entity.
LINE = [*SERIES, "unit", "country_code"]
PANEL_YEARS = (1850, 2025)


def yearly_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """(series, unit, country_code, year, value) of current rows in converted units."""
    series = load(spark, base_dir, "series_files")
    rows = current_rows(series).select("year", "value", "unit", *SERIES, "country_code")
    rows = convert_units(rows, load(spark, base_dir, "unit_rules")).select(
        *SERIES, "unit", normalize_code("country_code").alias("country_code"), "year", finite_or_null("value").alias("value")
    )
    # All that follows looks at one entity's values of an indicator, so the rows are moved to them once.
    rows = dealt_by(rows.dropna(), "category", "indicator", "unit", "country_code", table=series)
    # One sort serves to find equal values, their mean, and what follows per line.
    same = Window.partitionBy(*LINE, "year")
    rows = rows.withColumn("_before", F.lag("value").over(same.orderBy("value"))).where("_before IS NULL OR _before <> value")
    rows = rows.withColumn("_n", F.row_number().over(same.orderBy("value"))).withColumn("_mean", F.avg("value").over(same))
    return rows.where("_n = 1").select(*LINE, "year", F.col("_mean").alias("value"))


def covariates(spark: SparkSession, base_dir: str, *measures: str) -> DataFrame:
    """Measures of the covariate panel per entity code and year."""
    return panel_values(spark, base_dir).where(F.col("year").between(*PANEL_YEARS)).select("country_code", "year", *measures)


def boundary_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct entity codes that a boundary bears."""
    codes = load(spark, base_dir, "boundaries").select(normalize_code("iso_3166_1_alpha_2_codes").alias("country_code"))
    return codes.dropna().distinct()


def project_emission_trends(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The straight line through each entity's values of its last ``n`` calendar
    years, and the year, as a fraction, in which it reaches zero (null when it
    doesn't move towards zero)."""
    last = F.max("year").over(Window.partitionBy(*LINE))
    recent = yearly_values(spark, base_dir).withColumn("last_year", last).where(F.col("year") > F.col("last_year") - n)
    # Years count from the last one, so the line's height there is its intercept.
    x = F.col("year") - F.col("last_year")
    flat = F.min("value") == F.max("value")
    fitted = recent.groupBy(*LINE, "last_year").agg(
        F.count("*").alias("points"),
        F.when(flat, 0.0).otherwise(F.regr_slope("value", x)).alias("slope"),
        F.when(flat, F.max("value")).otherwise(F.regr_intercept("value", x)).alias("level"),
    )
    towards = F.signum("slope") * F.signum("level") < 0
    zero = F.when(towards, F.col("last_year") - F.col("level") / F.col("slope"))
    return fitted.where("points >= 2").select(*LINE, "last_year", "points", "slope", "level", zero.alias("zero_year"))


def decompose_emission_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entity's change since the year before, split into the effects of
    population, GDP per head and emissions per unit of GDP by logarithmic means,
    so that the three add up to the change.  The effects are null unless
    emissions, population and GDP are positive in both years."""
    panel = covariates(spark, base_dir, "population_total", "gdp_current_usd")
    covered = F.lag(F.struct("year", "p", "g")).over(Window.partitionBy("country_code").orderBy("year"))
    panel = panel.select("country_code", "year", F.col("population_total").alias("p"), F.col("gdp_current_usd").alias("g")).withColumn("c", covered)
    before = F.lag(F.struct("year", "value")).over(Window.partitionBy(*LINE).orderBy("year"))
    pairs = yearly_values(spark, base_dir).withColumn("v", before).where(F.col("v.year") == F.col("year") - 1)
    since = F.col("c.year") == F.col("year") - 1
    pairs = pairs.join(panel, ["country_code", "year"], "left").select(
        *LINE, "year", F.col("value").alias("e"), "p", "g",
        F.struct(F.col("v.value").alias("e"), F.when(since, F.col("c.p")).alias("p"), F.when(since, F.col("c.g")).alias("g")).alias("b"),
    )
    change = F.col("e") - F.col("b.e")
    positive = F.least("e", "p", "g", "b.e", "b.p", "b.g") > 0
    for c in ("e", "p", "g", "b.e", "b.p", "b.g"):  # least() skips nulls
        positive = positive & F.col(c).isNotNull()
    mean = F.when(F.col("e") == F.col("b.e"), F.col("e")).otherwise(F.try_divide(change, F.ln(F.col("e") / F.col("b.e"))))
    growth = {c: F.ln(F.col(c) / F.col(f"b.{c}")) for c in ("e", "p", "g")}
    effects = {
        "population_effect": growth["p"], "income_effect": growth["g"] - growth["p"], "intensity_effect": growth["e"] - growth["g"],
    }
    return pairs.select(*LINE, "year", change.alias("change"), *[F.when(positive, mean * x).alias(name) for name, x in effects.items()])


def compare_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every indicator, unit, entity and year with two sources or more: the
    lowest and highest value, who reports them, and their distance as a share
    of the larger one."""
    key = ["category", "indicator", "unit", "country_code", "year"]
    per = yearly_values(spark, base_dir).groupBy(*key).agg(
        F.count("*").alias("sources"),
        F.min(F.struct("value", "source")).alias("lo"),
        F.min(F.struct((-F.col("value")).alias("below"), "source")).alias("hi"),
    )
    lo, hi = F.col("lo.value"), 0.0 - F.col("hi.below")
    larger = F.greatest(F.abs(lo), F.abs(hi))
    return per.where("sources >= 2").select(
        *key, "sources", lo.alias("lo"), F.col("lo.source").alias("lo_source"), hi.alias("hi"), F.col("hi.source").alias("hi_source"),
        F.when(larger == 0, 0.0).otherwise((hi - lo) / F.nullif(larger, F.lit(0.0))).alias("spread"),
    )


def emission_inequality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unequally each series and year is spread over people, everyone
    counting with their country's value per head: the Gini coefficient, and the
    share of the highest-emitting tenth.  Regions are left out, as their
    countries hold them."""
    nations = boundary_codes(spark, base_dir).where(~F.col("country_code").contains("-"))
    people = covariates(spark, base_dir, "population_total").where("population_total > 0").join(nations, "country_code", "left_semi")
    rows = yearly_values(spark, base_dir).join(people, ["country_code", "year"]).withColumnRenamed("population_total", "p")
    rows = dealt_by(rows, *SERIES, "unit", "year", table=load(spark, base_dir, "series_files"))
    group = Window.partitionBy(*SERIES, "unit", "year")
    before = group.orderBy(F.col("value") / F.col("p"), "country_code").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        *SERIES, "unit", "year", "p", F.col("value").alias("e"), F.sum("p").over(group).alias("people"),
        F.coalesce(F.sum("p").over(before), F.lit(0.0)).alias("p0"), F.coalesce(F.sum("value").over(before), F.lit(0.0)).alias("e0"),
    )
    # Emissions of the part of each country's people that lies beyond the lowest nine tenths.
    top = F.least(F.col("p"), F.greatest(F.lit(0.0), F.col("p0") + F.col("p") - 0.9 * F.col("people"))) * F.col("e") / F.col("p")
    total = F.sum("e")
    fair = (F.min("e") >= 0) & (F.max("e") > 0)
    found = rows.groupBy(*SERIES, "unit", "year").agg(
        F.count("*").alias("entities"),
        F.max("people").alias("people"),
        (total / F.max("people")).alias("per_head"),
        F.when(fair, 1 - F.sum(F.col("p") * (2 * F.col("e0") + F.col("e"))) / F.max("people") / F.nullif(total, F.lit(0.0))).alias("gini"),
        F.when(fair, F.sum(top) / F.nullif(total, F.lit(0.0))).alias("top_share"),
    )
    return found.where("entities >= 2")


SPLICED = StructType().add("year", "integer").add("value", "double").add("source", "string").add("factor", "double")


@F.udf(ArrayType(SPLICED), useArrow=True)
def splice(sources):
    """Years of the first source, then those that only later ones have, scaled to agree with what is there."""
    built, out = {}, []
    for _, source, values in sources:
        both = [(built[year], value) for year, value in values if year in built]
        old, new = sum(x for x, _ in both), sum(x for _, x in both)
        factor = old / new if old > 0 < new or old < 0 > new else 1.0
        more = {year: value * factor for year, value in values if year not in built}
        built |= more
        out += [(year, value, source, factor) for year, value in more.items()]
    return out


def splice_sources(
    spark: SparkSession, base_dir: str, preferred: Sequence[str] = (), out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """One long series per indicator, unit and entity from all its sources:
    the first source as it is, then the years that only later sources have,
    scaled by the ratio of both where they overlap.  ``preferred`` sources come
    first, the others by name.

    A group holds one entity's years only, so its sources are joined within a row."""
    key = ["category", "indicator", "unit", "country_code"]
    order = F.when(F.col("source").isin(*preferred), F.array_position(F.array(*map(F.lit, preferred)), F.col("source"))) if preferred else F.lit(None)
    per_source = yearly_values(spark, base_dir).groupBy(*key, "source").agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("values"))
    place = F.coalesce(order.cast("long"), F.lit(len(preferred) + 1).cast("long"))
    sources = per_source.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "source", "values"))).alias("sources"))
    spliced = sources.select(*key, F.explode(splice("sources")).alias("v"))
    out = spliced.select(*key, "v.year", "v.value", "v.source", "v.factor")
    return published(spark, out, "splice_sources", out_dir, overwrite=overwrite)


#: A series needs so many reported values in a year to estimate the others.
MIN_KNOWN = 10
#: Years of an entity that tell how it compares with others.
NEAREST = 15


def estimates(known: DataFrame, people: DataFrame, codes: DataFrame, year: int) -> DataFrame:
    """Values of ``year`` for entities in ``codes`` that have people but no known value then.

    An entity gets the series' median value per head of the year, times how its
    own value per head usually compares with the median: the median ratio over
    the ``NEAREST`` years that it reports nearest to this one, or 1 without any."""
    series = [*SERIES, "unit"]
    now = people.where(F.col("year") == year).select("country_code", F.col("population_total").alias("p"))
    enough = known.where(F.col("year") == year).groupBy(*series).count().where(F.col("count") >= MIN_KNOWN).select(*series)
    per_head = known.join(people, ["country_code", "year"]).withColumn("head", F.col("value") / F.col("population_total"))
    medians = per_head.groupBy(*series, "year").agg(F.percentile("head", 0.5).alias("median"))
    nearest = F.row_number().over(Window.partitionBy(*LINE).orderBy(F.abs(F.col("year") - year), "year"))
    ratios = per_head.join(medians, [*series, "year"]).withColumn("ratio", F.try_divide("head", "median")).where("ratio IS NOT NULL")
    own = ratios.withColumn("n", nearest).where(F.col("n") <= NEAREST).groupBy(*LINE).agg(F.percentile("ratio", 0.5).alias("own"))
    medians = medians.where(F.col("year") == year).drop("year")
    # The result has a row for each series and missing entity, so the pairs are formed outright.
    pairs = enough.join(medians, series, "left").crossJoin(now.where("p > 0").join(codes, "country_code", "left_semi"))
    missing = pairs.join(known.where(F.col("year") == year), LINE, "left_anti").join(own, LINE, "left")
    estimate = finite_or_null(F.col("median") * F.coalesce("own", F.lit(1.0)) * F.col("p"))
    return missing.select(*series, F.lit(year).alias("year"), "country_code", estimate.alias("estimate")).dropna()


def estimate_missing_values(
    spark: SparkSession, base_dir: str, year: int = 2023, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Estimate what mapped entities without a reported value emitted in a year,
    and write the estimates to a table of their own."""
    people = covariates(spark, base_dir, "population_total").where("population_total > 0")
    found = estimates(yearly_values(spark, base_dir), people, boundary_codes(spark, base_dir), year)
    return published(spark, found, "estimate_missing_values", out_dir, overwrite=overwrite)
