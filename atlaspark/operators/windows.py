"""Running totals and average ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    value: str,
    partition: Sequence[str],
    order: Sequence[Column | str],
    mask: Column | None = None,
) -> Column:
    """Running sum of ``value`` within ``partition`` in ``order`` (a ROWS frame,
    so repeated rows each add once).  Where ``value`` is null, or ``mask`` is
    false, the total is null; later totals resume and ignore that row."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keep = F.col(value).isNotNull()
    if mask is not None:
        keep = keep & mask
    return F.when(keep, F.sum(value).over(w))


def average_rank(df: DataFrame, value: str, partition: Sequence[str], out: str = "rank") -> DataFrame:
    """Ascending rank of ``value`` within ``partition``; tied values share the
    mean of the 1-based positions they occupy, nulls get a null rank."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).asc_nulls_last())
    ties = w.rangeBetween(Window.currentRow, Window.currentRow)
    r = F.rank().over(w) + (F.count(value).over(ties) - 1) / 2.0
    return df.withColumn(out, F.when(F.col(value).isNotNull(), r.cast("double")))
