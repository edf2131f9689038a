"""Map scales: per-group bounds, magnitude prefixes, ticks and row values.

A *layer group* is whatever one map shows (a slice, or a slice under one
normalization).  ``layer_stats`` gives one row per group; ``layer_rows``
joins it back to the rows on the group keys and computes the plotted value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlaspark.functions.labels import NO_DATA, even_ticks, symlog, tick_labels, two_decimals, unit_label
from atlaspark.operators.ranges import RangeMode, bounds, value_stats
from atlaspark.operators.windows import average_rank

SCALES = ("absolute", "relative", "rank", "log")

# Magnitude steps: thresholds, divisors and unit prefixes.
MAGNITUDES = [(1e9, "G"), (1e6, "M"), (1e3, "k")]


def check_scale(scale: str) -> str:
    if scale not in SCALES:
        raise ValueError(f"unknown scale: {scale!r}")
    return scale


def magnitude(b: Column) -> tuple[Column, Column]:
    """Divisor and unit prefix for a bound magnitude ``b`` (1 and '' below 1e3 or null)."""
    m = F.lit(1.0)
    prefix = F.lit("")
    for threshold, p in reversed(MAGNITUDES):
        m = F.when(b >= threshold, F.lit(threshold)).otherwise(m)
        prefix = F.when(b >= threshold, F.lit(p)).otherwise(prefix)
    return m, prefix


def scaled_bounds(stats: DataFrame, scale: str, mode: RangeMode) -> DataFrame:
    """Add ``lo, hi, b, m, prefix, zmin, zmax`` to a :func:`value_stats` frame."""
    lo, hi = bounds(mode)
    out = stats.withColumn("lo", lo).withColumn("hi", hi)
    out = out.withColumn("b", F.greatest(F.abs("lo"), F.abs("hi")))
    m, prefix = magnitude(F.col("b"))
    out = out.withColumn("m", m).withColumn("prefix", prefix)
    if scale == "absolute":
        zmin, zmax = -F.col("b") / F.col("m"), F.col("b") / F.col("m")
    elif scale == "relative":
        zmin, zmax = F.col("lo") / F.col("m"), F.col("hi") / F.col("m")
    elif scale == "rank":
        zmin = (F.lit(1.0) + F.col("cnt_min")) / 2.0
        zmax = F.col("n") - (F.col("cnt_max") - 1) / 2.0
    else:
        zmin, zmax = symlog("vmin"), symlog("vmax")
    return out.withColumn("zmin", zmin.cast("double")).withColumn("zmax", zmax.cast("double"))


def layer_stats(
    rows: DataFrame,
    keys: Sequence[str],
    scale: str,
    mode: RangeMode,
    type_value: Column,
    value: str = "v",
    unit: str = "unit",
) -> DataFrame:
    """One row per layer group: ``no_data, zmin, zmax, unit, ticks, tick_labels``
    plus the helpers ``m`` and ``n``.  ``type_value`` decides the '/year' suffix."""
    check_scale(scale)
    stats = value_stats(rows, keys, value=value, unit=unit, mode=mode, extremes=scale == "rank")
    return finish_layer(stats, keys, scale, mode, type_value)


def finish_layer(stats: DataFrame, keys: Sequence[str], scale: str, mode: RangeMode, type_value: Column) -> DataFrame:
    """Bounds, unit, ticks and labels from per-group statistics (``vmin, vmax,
    n, unit`` and, as the scale and mode need, ``qlo, qhi, cnt_min, cnt_max``)."""
    out = scaled_bounds(stats, scale, mode)
    no_data = F.col("n") == 0
    shown_unit = F.concat(F.col("prefix"), F.col("unit")) if scale in ("absolute", "relative") else F.col("unit")
    out = out.withColumn("no_data", no_data)
    out = out.withColumn("unit", F.when(no_data, F.lit("")).otherwise(unit_label(shown_unit, type_value)))
    out = out.withColumn("zmin", F.when(no_data, F.lit(0.0)).otherwise(F.col("zmin")))
    out = out.withColumn("zmax", F.when(no_data, F.lit(1.0)).otherwise(F.col("zmax")))
    empty = F.array().cast("array<double>")
    ticks = F.when(no_data, empty).otherwise(even_ticks(F.col("zmin"), F.col("zmax"), scale == "absolute"))
    out = out.withColumn("ticks", ticks)
    out = out.withColumn("tick_labels", tick_labels(F.col("ticks")))
    return out.select(*keys, "no_data", "zmin", "zmax", "unit", "ticks", "tick_labels", "m", "n")


def layer_rows(
    rows: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    scale: str,
    value: str = "v",
    unit: str = "unit",
) -> DataFrame:
    """Rows with the plotted value ``z`` and their group's bounds, unit and ticks.

    The stats frame has one row per group, so the join is many-to-one and
    adaptive execution broadcasts it whenever it is small."""
    keys = list(keys)
    if not keys:
        raise ValueError("layer_rows needs at least one group key column")
    joined = rows.drop(unit).join(stats, keys, "left")
    if scale == "rank":
        joined = average_rank(joined, value, keys, out="_rank")
        z = F.col("_rank")
    elif scale == "log":
        z = symlog(value)
    else:
        z = F.col(value) / F.col("m")
    joined = joined.withColumn("z", F.when(F.col("no_data"), F.lit(0.0)).otherwise(z.cast("double")))
    return joined.drop("_rank")


def hover_label(indicator: Column, normalization: Column, z: Column, unit: Column, missing: Column) -> Column:
    """'<indicator> (<normalization>) = <z, 2 decimals> <unit>' or '... = No data'."""
    head = F.concat(indicator, F.lit(" ("), normalization, F.lit(") = "))
    return F.when(missing, F.concat(head, F.lit(NO_DATA))).otherwise(F.concat(head, two_decimals(z), F.lit(" "), unit))
