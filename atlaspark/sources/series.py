"""Landed series files: current content, facts and canonical rows.

``series_files`` holds every landing of every series file.  A file may land
again with revised values; its latest landing is its current content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlaspark.functions.text import nan_to_null, normalize_code, not_blank

SERIES = ["category", "indicator", "source"]
SLICE = SERIES + ["year"]
CANONICAL = ["year", "country", "value", "unit", "category", "indicator", "source", "country_code"]


def current_rows(series: DataFrame) -> DataFrame:
    """Rows of each file's latest landing.

    Superseded landings are few, one row each, and are sent to every task, so
    the rows themselves are filtered where they are read.
    """
    landings = series.select("file_name", "landed_at").distinct()
    latest = F.max("landed_at").over(Window.partitionBy("file_name"))
    superseded = landings.withColumn("_latest", latest).filter(F.col("landed_at") < F.col("_latest"))
    return without_landings(series, superseded)


def without_landings(series: DataFrame, landings: DataFrame) -> DataFrame:
    """Rows of other landings than these (``file_name``, ``landed_at``)."""
    landed = series.filter(F.col("file_name").isNotNull() & F.col("landed_at").isNotNull())
    return landed.join(F.broadcast(landings.select("file_name", "landed_at")), ["file_name", "landed_at"], "left_anti")


#: Rows that a task can sort in a few hundred MB.
TASK_ROWS = 500_000


def dealt_by(rows: DataFrame, *columns: str, table: DataFrame) -> DataFrame:
    """Rows moved by these columns to the session's number of shuffle partitions, or
    to more if the ``table`` that they come from has over ``TASK_ROWS`` rows for each.

    Names repeat so often that rows take many times the memory of what is moved.
    Adaptive execution sees only the latter, and would merge partitions until they
    no longer fit a task's memory; it leaves an explicit number as it is.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(parts, -(-table.count() // TASK_ROWS)), *columns)


def clean_facts(series: DataFrame) -> DataFrame:
    """Current rows with a year and a non-blank code; code trimmed and
    upper-cased, NaN values as null.  Repeated rows stay repeated."""
    return (
        current_rows(series)
        .filter(F.col("year").isNotNull() & not_blank("country_code"))
        .withColumn("country_code", normalize_code("country_code"))
        .withColumn("value", nan_to_null("value"))
    )


def data_names(series: DataFrame) -> DataFrame:
    """Distinct non-blank entity names as written, over all landings."""
    return series.select("country").filter(not_blank("country")).distinct()


def complete_rows(rows: DataFrame) -> DataFrame:
    """The eight canonical columns, dropping rows with a null, NaN or blank field."""
    out = rows.select(*CANONICAL)
    cond = ~F.isnan("value")
    for c in CANONICAL:
        cond = cond & F.col(c).isNotNull()
    for c in ["country", "unit", "category", "indicator", "source", "country_code"]:
        cond = cond & not_blank(c)
    return out.filter(cond)


def join_on(left: DataFrame, right: DataFrame, cols, how: str = "inner") -> DataFrame:
    """Join on columns where a null matches a null (grouping keys such as a
    series or slice may hold nulls), keeping one copy of each column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])
