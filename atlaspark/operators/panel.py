"""Covariate pages, the dense entity-by-year panel and normalization."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The six covariate measures fetched per entity and year.
MEASURES = [
    "population_total",
    "gdp_current_usd",
    "gdp_percapita_current_usd",
    "gdp_ppp_current_intl",
    "gdp_percapita_ppp_current_intl",
    "area_km2",
]

# One record of a page's record list, each parsed by itself, so that an odd one
# costs no other; numbers are read as text and cast, so that a quoted number or
# an odd token nulls one field.
RECORD_SCHEMA = "struct<country:struct<id:string,value:string>,date:string,value:string>"


def page_records_text(body: str | Column = "body") -> Column:
    """The JSON text of a body's second element (null when absent)."""
    return F.get_json_object(F.col(body) if isinstance(body, str) else body, "$[1]")


def _parsed(body: str | Column) -> Column:
    """The body as the only element of a list, or null: inside a list, text
    after the JSON value is an error, which a parser of the bare body ignores."""
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    whole = F.try_variant_get(parsed, "$[0]", "variant").isNotNull() & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(whole, parsed)


def page_counts(body: str | Column = "body") -> Column:
    """A page counts when its body is a JSON list whose second element is a list."""
    return F.try_variant_get(_parsed(body), "$[0][1]", "array<variant>").isNotNull()


def page_problem(body: str | Column = "body") -> Column:
    """Why a page does not count: 'not_json', 'error', 'no_records'; null if it counts."""
    b = F.col(body) if isinstance(body, str) else body
    return (
        F.when(_parsed(b).isNull(), F.lit("not_json"))
        .when(F.coalesce(F.json_array_length(b), F.lit(0)) < 2, F.lit("error"))
        .when(~page_counts(b), F.lit("no_records"))
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per record of each counted page: ``page_id, position, measure,
    country_code, country, year, value`` plus ``fetched_at``."""
    texts = F.from_json(page_records_text("body"), "array<string>")
    exploded = pages.filter(page_counts("body")).select(
        "page_id", "measure", "fetched_at", F.posexplode(texts).alias("position", "text")
    ).withColumn("r", F.from_json("text", RECORD_SCHEMA))
    return exploded.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "measure",
        F.col("r.country.id").alias("country_code"),
        F.col("r.country.value").alias("country"),
        F.col("r.date").try_cast("double").try_cast("int").alias("year"),
        F.col("r.value").try_cast("double").alias("value"),
        "fetched_at",
    )


def latest_records(records: DataFrame) -> DataFrame:
    """One value per (measure, code, year): the record of the latest fetch,
    then the largest page_id (then the last position within a page)."""
    order = F.struct("fetched_at", "page_id", "position")
    return records.groupBy("measure", "country_code", "year").agg(
        F.max_by(F.struct("country", "value", "fetched_at"), order).alias("r")
    ).select("measure", "country_code", "year", "r.country", "r.value", "r.fetched_at")


def entity_names(records: DataFrame) -> DataFrame:
    """Every entity code seen, named by its smallest name."""
    return (
        records.filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.min("country").alias("country"))
    )


def dense_grid(entities: DataFrame, start: int = 1850, end: int = 2025) -> DataFrame:
    """Every entity × every year from ``start`` to ``end`` inclusive (none if start > end).

    Each entity row expands locally through ``sequence``; no join is needed."""
    if start > end:
        return entities.select("country_code", F.lit(None).cast("int").alias("year"), "country").limit(0)
    years = F.explode(F.sequence(F.lit(start), F.lit(end)))
    return entities.select("country_code", years.alias("year"), "country")


def pivot_measures(records: DataFrame, measures=MEASURES) -> DataFrame:
    """Latest value of each measure per (code, year) in a single aggregation:
    each measure's ``max_by`` only sees the records of that measure."""
    order = F.struct("fetched_at", "page_id", "position")
    aggs = [
        F.max_by("value", F.when(F.col("measure") == m, order)).alias(m)
        for m in measures
    ]
    return (
        records.filter(F.col("country_code").isNotNull() & F.col("year").isNotNull())
        .groupBy("country_code", "year")
        .agg(*aggs)
    )


RATIOS = {
    "gdp_percapita": ("gdp_current_usd", "population_total"),
    "gdp_ppp_percapita": ("gdp_ppp_current_intl", "population_total"),
    "population_density": ("population_total", "area_km2"),
}


def with_ratios(df: DataFrame) -> DataFrame:
    """Per-capita GDP, per-capita PPP GDP and density; null on a null side or a zero divisor."""
    return df.withColumns({k: F.try_divide(a, b) for k, (a, b) in RATIOS.items()})


def measure_values(records: DataFrame) -> DataFrame:
    """The panel's measures and ratios for the (code, year) cells that have
    records.  Facts joined to it get the same denominators as from the dense
    panel, whose other cells are all null, without building the grid."""
    return with_ratios(pivot_measures(records))


def assemble_panel(records: DataFrame, start: int = 1850, end: int = 2025) -> DataFrame:
    """Dense panel with the six measures, missing flags and derived ratios."""
    grid = dense_grid(entity_names(records), start, end)
    values = pivot_measures(records)
    panel = grid.join(values, ["country_code", "year"], "left")
    flags = {f"missing_{m}": F.col(m).isNull() for m in MEASURES}
    panel = with_ratios(panel.withColumns(flags))
    return panel.select(
        "country_code", "year", "country", *MEASURES, *flags.keys(), *RATIOS.keys()
    )


def fill_gaps(panel: DataFrame, measures=MEASURES) -> DataFrame:
    """Nulls between two known years of an entity's measure put on the straight
    line between the nearest two; ``filled_<measure>`` marks them.  Years before
    the first or after the last known one stay null."""
    past = Window.partitionBy("country_code").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    future = Window.partitionBy("country_code").orderBy("year").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known = {m: F.when(F.col(m).isNotNull(), F.struct("year", F.col(m).alias("value"))) for m in measures}
    ends = {f"_from_{m}": F.last(known[m], ignorenulls=True).over(past) for m in measures}
    ends |= {f"_to_{m}": F.first(known[m], ignorenulls=True).over(future) for m in measures}
    out = panel.withColumns(ends)
    line = {
        m: F.col(f"_from_{m}.value") + (F.col(f"_to_{m}.value") - F.col(f"_from_{m}.value"))
        * (F.col("year") - F.col(f"_from_{m}.year")) / F.nullif(F.col(f"_to_{m}.year") - F.col(f"_from_{m}.year"), F.lit(0))
        for m in measures
    }
    filled = {f"filled_{m}": F.col(m).isNull() & line[m].isNotNull() for m in measures}
    return out.withColumns(filled | {m: F.coalesce(F.col(m), line[m]) for m in measures}).drop(*ends)


@dataclass(frozen=True)
class NormSpec:
    """value_norm_<name> = value / (denominator / divisor); unit_norm_<name> = unit + suffix."""

    name: str
    denominator: str
    divisor: float
    suffix: str


# The seven stored normalizations: name, denominator column, divisor, unit suffix.
NORM_SPECS = [
    NormSpec("area", "area_km2", 1.0, "/km²"),
    NormSpec("population", "population_total", 10.0, "/hab"),
    NormSpec("gdp", "gdp_current_usd", 1e6, "/GDP M$"),
    NormSpec("ppp", "gdp_ppp_current_intl", 1e6, "/GDP(PPP) M$"),
    NormSpec("gdp_hab", "gdp_percapita", 1e3, "/k$/hab"),
    NormSpec("ppp_hab", "gdp_ppp_percapita", 1e3, "/k$(PPP)/hab"),
    NormSpec("densite", "population_density", 1.0, "/hab/km²"),
]


def denominator_columns(specs: Sequence[NormSpec]) -> list[str]:
    """Columns that :func:`with_denominators` adds."""
    return [f"_d_{d}" for d in sorted({s.denominator for s in specs})]


def with_denominators(rows: DataFrame, panel: DataFrame, specs: Sequence[NormSpec] = NORM_SPECS) -> DataFrame:
    """Left-join rows to the panel on (country_code, year).

    Only the denominators cross the shuffle; adaptive execution broadcasts the
    panel side when it is small and splits skewed keys otherwise."""
    found = [F.col(c.removeprefix("_d_")).alias(c) for c in denominator_columns(specs)]
    return rows.join(panel.select("country_code", "year", *found), ["country_code", "year"], "left")


def normalized_columns(facts: DataFrame, specs: Sequence[NormSpec] = NORM_SPECS) -> DataFrame:
    """A normalized value and its unit for every spec, in place of the denominators."""
    cols = []
    for s in specs:
        value = F.try_divide(F.col("value"), F.col(f"_d_{s.denominator}") / F.lit(s.divisor))
        cols += [value.alias(f"value_norm_{s.name}"), F.concat(F.col("unit"), F.lit(s.suffix)).alias(f"unit_norm_{s.name}")]
    dropped = denominator_columns(specs)
    return facts.select(*[c for c in facts.columns if c not in dropped], *cols)


def normalize(facts: DataFrame, panel: DataFrame, specs: Sequence[NormSpec] = NORM_SPECS) -> DataFrame:
    """Facts with a normalized value and its unit for every spec."""
    joined = with_denominators(facts, panel, specs)
    return normalized_columns(joined.select(*facts.columns, *denominator_columns(specs)), specs)
