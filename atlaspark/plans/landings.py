"""How the landings of a series file differ, and which of them to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlaspark.functions.text import finite_or_null, nan_to_null, normalize_code
from atlaspark.session import run_folder
from atlaspark.sources.series import SERIES
from atlaspark.sources.sinks import write_parquet
from atlaspark.sources.tables import load

LANDING = ["file_name", "landed_at"]
POINT = [*SERIES, "country", "year", "unit"]


def numbered_landings(series: DataFrame) -> DataFrame:
    """Each landing with its number ``n`` within its file from 1, and the landing after it."""
    w = Window.partitionBy("file_name").orderBy("landed_at")
    return series.select(*LANDING).distinct().select(
        *LANDING, F.row_number().over(w).alias("n"), F.lead("landed_at").over(w).alias("next_landed_at"),
        F.lag("landed_at").over(w).alias("previous_landed_at"),
    )


def series_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points that a landing added, removed or revised against the landing
    before it, with their old and new values.

    A point's landings are looked at side by side: one that the landing before
    lacks was added, one that the landing after lacks was removed there."""
    series = load(spark, base_dir, "series_files")
    points = series.groupBy(*LANDING, *POINT).agg(F.array_sort(F.collect_set(nan_to_null("value"))).alias("values"))
    w = Window.partitionBy("file_name", *POINT).orderBy("n")
    seen = points.join(numbered_landings(series), LANDING).select(
        "*", F.lag("n").over(w).alias("before"), F.lag("values").over(w).alias("old"), F.lead("n").over(w).alias("after")
    )
    kept = F.col("before") == F.col("n") - 1
    none = F.lit(None).cast("array<double>")
    own = F.when((F.col("n") > 1) & ~F.coalesce(kept, F.lit(False)), "added").when(kept & (F.col("old") != F.col("values")), "revised")
    gone = F.col("next_landed_at").isNotNull() & ~F.coalesce(F.col("after") == F.col("n") + 1, F.lit(False))
    changes = F.array(
        F.struct(
            "landed_at", "previous_landed_at", own.alias("change"),
            F.when(own == "revised", F.col("old")).otherwise(none).alias("old_values"), F.col("values").alias("new_values"),
        ),
        F.struct(
            F.col("next_landed_at").alias("landed_at"), F.col("landed_at").alias("previous_landed_at"),
            F.when(gone, "removed").alias("change"), F.col("values").alias("old_values"), none.alias("new_values"),
        ),
    )
    found = seen.select("file_name", *POINT, F.inline(F.filter(changes, lambda x: x["change"].isNotNull())))
    return found.select(*LANDING, "previous_landed_at", *POINT, "change", "old_values", "new_values")


VERDICT = "array<struct<n int, points long, lost double, accepted boolean, reason string, current boolean>>"


def judge(landings: list, patterns: list, most_lost: float) -> list[tuple]:
    """Verdicts on one file's landings, given as their numbers from 1 and
    whether a column is missing.  ``patterns`` holds sets of landings with how
    many points exactly those have."""
    has = [(set(pattern.landings), pattern.points) for pattern in patterns]
    base, found = None, []
    for landing in sorted(landings, key=lambda x: x.n):
        lost = None
        if base is not None:
            held = sum(points for own, points in has if base in own)
            lost = sum(points for own, points in has if base in own and landing.n not in own) / held if held else 0.0
        reason = "missing_column" if landing.missing else "lost_points" if lost is not None and lost > most_lost else None
        base = landing.n if reason is None else base
        found.append((landing.n, sum(points for own, points in has if landing.n in own), lost, reason is None, reason))
    return [(*verdict, verdict[0] == base) for verdict in found]


def landing_verdicts(series: DataFrame, most_lost: float = 0.1) -> DataFrame:
    """One row per landing: its points, the share of the last accepted
    landing's points that it lacks, and whether it is accepted and current.

    Points are reduced to how many of them each set of landings shares before
    a file's landings meet, so a file of any size is judged from few numbers."""
    landings = series.groupBy(*LANDING).agg(
        ((F.count("year") == 0) | (F.count("value") == 0) | (F.count("country_code") == 0)).alias("missing")
    )
    numbered = landings.join(numbered_landings(series), LANDING)
    points = (
        series.select(*LANDING, "year", normalize_code("country_code").alias("code"), finite_or_null("value").alias("value"))
        .dropna(subset=["year", "code", "value"])
        .join(numbered.select(*LANDING, "n"), LANDING)
        .groupBy("file_name", "year", "code")
        .agg(F.array_sort(F.collect_set("n")).alias("landings"))
    )
    shared = points.groupBy("file_name", "landings").agg(F.count("*").alias("points"))
    patterns = shared.groupBy("file_name").agg(F.collect_list(F.struct("landings", "points")).alias("patterns"))
    files = numbered.groupBy("file_name").agg(F.collect_list(F.struct("n", "missing")).alias("landings")).join(patterns, "file_name", "left")
    judged = F.udf(lambda own, has: judge(own, has or [], most_lost), VERDICT)("landings", "patterns")
    verdicts = files.select("file_name", F.inline(judged))
    return verdicts.join(numbered.select(*LANDING, "n"), ["file_name", "n"]).select(
        *LANDING, "points", "lost", "accepted", "reason", "current"
    )


def screen_landings(
    spark: SparkSession, base_dir: str, most_lost: float = 0.1, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Judge every landing.  A landing is refused when it lacks a required
    column or more than ``most_lost`` of the points of the last good one.  The
    rows of each file's last good landing are written as the accepted table,
    those of refused landings as the quarantine table."""
    series = load(spark, base_dir, "series_files")
    root = out_dir or run_folder(spark, "screen_landings")
    write_parquet(landing_verdicts(series, most_lost), f"{root}/verdicts", overwrite=overwrite)
    verdicts = spark.read.parquet(f"{root}/verdicts")
    write_parquet(series.join(verdicts.where("current"), LANDING, "left_semi"), f"{root}/accepted", overwrite=overwrite)
    write_parquet(series.join(verdicts.where("NOT accepted"), LANDING, "left_semi"), f"{root}/quarantine", overwrite=overwrite)
    return verdicts
