"""Per-slice value ranges: raw, quantile and scaled bounds.

Every statistic is an aggregate that combines map-side, so a hot slice is
reduced on each partition before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeMode:
    """``raw`` (min and max), ``q<p>`` (quantiles p and 1 - p) or ``*<f>`` (f × min, f × max)."""

    kind: str
    param: float | None = None

    @staticmethod
    def parse(mode: str) -> "RangeMode":
        if mode == "raw":
            return RangeMode("raw")
        try:
            if mode.startswith("q"):
                p = float(mode[1:])
                if not 0.0 <= p <= 0.5:
                    raise ValueError
                return RangeMode("quantile", p)
            if mode.startswith("*"):
                return RangeMode("scaled", float(mode[1:]))
        except ValueError:
            pass
        raise ValueError(f"unknown range mode: {mode!r}")


def value_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    unit: str | None = None,
    mode: RangeMode | None = None,
    extremes: bool = False,
) -> DataFrame:
    """One row per group with ``vmin, vmax, n`` and, as asked, ``unit``
    (smallest non-null), ``qlo, qhi`` (exact quantiles of ``mode``) and
    ``cnt_min, cnt_max`` (how many rows hold the extreme values, which give
    the rank bounds).

    All aggregates combine map-side (the exact percentile keeps a count per
    distinct value).  Extreme counts take a first level that counts each
    distinct value, so a hot group is reduced before it is shuffled."""
    keys = list(keys)
    v = F.col(value)
    if extremes:
        first = [F.count(F.lit(1)).alias("_cnt")]
        if unit:
            first.append(F.min(unit).alias("_unit"))
        counted = df.groupBy(*keys, value).agg(*first)
        weight = F.col("_cnt")
        aggs = [
            F.min(v).alias("vmin"),
            F.max(v).alias("vmax"),
            F.coalesce(F.sum(F.when(v.isNotNull(), weight)), F.lit(0)).cast("long").alias("n"),
            F.min_by("_cnt", v).alias("cnt_min"),
            F.max_by("_cnt", v).alias("cnt_max"),
        ]
        if unit:
            aggs.append(F.min("_unit").alias("unit"))
        source = counted
    else:
        weight = None
        aggs = [F.min(v).alias("vmin"), F.max(v).alias("vmax"), F.count(v).alias("n")]
        if unit:
            aggs.append(F.min(unit).alias("unit"))
        source = df
    if mode is not None and mode.kind == "quantile":
        p = mode.param
        pct = F.array(F.lit(p), F.lit(1.0 - p))
        q = F.percentile(v, pct, weight) if weight is not None else F.percentile(v, pct)
        aggs.append(q.alias("_q"))
    out = source.groupBy(*keys).agg(*aggs)
    if mode is not None and mode.kind == "quantile":
        out = out.withColumn("qlo", F.col("_q")[0]).withColumn("qhi", F.col("_q")[1]).drop("_q")
    return out


def bounds(mode: RangeMode) -> tuple[Column, Column]:
    """``lo`` and ``hi`` over a frame from :func:`value_stats`."""
    if mode.kind == "raw":
        return F.col("vmin"), F.col("vmax")
    if mode.kind == "quantile":
        return F.col("qlo"), F.col("qhi")
    f = F.lit(mode.param)
    return F.col("vmin") * f, F.col("vmax") * f


def zero_position(lo: Column, hi: Column) -> Column:
    """Where zero sits in [lo, hi]: |lo / (hi - lo)|, or 0.5 when lo = hi."""
    return F.when(hi == lo, F.lit(0.5)).otherwise(F.abs(F.try_divide(lo, hi - lo)))


def spans_zero(lo: Column, hi: Column) -> Column:
    return (lo <= 0) & (hi >= 0)
