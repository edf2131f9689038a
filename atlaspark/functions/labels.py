"""Display helpers: symmetric log, units, ticks and labels.

Exact decimal rounding of a double (ties to even on its exact binary value,
or half away from zero) has no native Spark expression, so the three label
writers are Arrow-batched pandas UDFs; everything else is native.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from atlaspark.functions.text import as_col

NO_DATA = "No data"
# Digits enough for the largest double with two decimals.
_WIDE = Context(prec=320)


def symlog(c: str | Column) -> Column:
    """sign(x) × log10(|x| + 1): odd, increasing, and defined at zero."""
    c = as_col(c)
    return F.signum(c) * F.log10(F.abs(c) + F.lit(1.0))


def unit_label(unit: str | Column, type_: str | Column) -> Column:
    """'/year' appended for annual values; a null unit gives ''."""
    unit, type_ = as_col(unit), as_col(type_)
    return F.when(unit.isNull(), F.lit("")).when(type_ == "Annual", F.concat(unit, F.lit("/year"))).otherwise(unit)


def scientific_text(v: float | None) -> str:
    """1.23×10^5 style text; trailing mantissa zeros dropped, one decimal kept."""
    if v is None or v != v:
        return NO_DATA
    mantissa, exponent = f"{v:.2e}".split("e")
    mantissa = mantissa.rstrip("0")
    if mantissa.endswith("."):
        mantissa += "0"
    return f"{mantissa}×10^{int(exponent)}"


def tick_text(t: float) -> str:
    """Integer above 100, one decimal above 10, else two (ties to even)."""
    if not math.isfinite(t):
        return NO_DATA if math.isnan(t) else "∞" if t > 0 else "-∞"
    a = abs(t)
    if a > 100:
        return str(int(round(t)))
    r = round(t, 1) if a > 10 else round(t, 2)
    return repr(float(r))


def fixed2_text(z: float) -> str:
    """Exactly two decimals, rounding the exact binary value half away from zero; infinities as ∞."""
    if math.isinf(z):
        return "∞" if z > 0 else "-∞"
    return str(Decimal(z).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP, context=_WIDE))


@F.pandas_udf(StringType())
def scientific_label(v: pd.Series) -> pd.Series:
    return v.map(lambda x: scientific_text(None if pd.isna(x) else float(x)))


#: Texts of n / 100 and n / 10 for n from -1000 to 1000.
_HUNDREDTHS, _TENTHS = (pa.array([repr(n / parts) for n in range(-1000, 1001)]) for parts in (100, 10))


def tick_texts(ticks: np.ndarray) -> pa.Array:
    """:func:`tick_text` of each number."""
    size = np.abs(ticks)
    scaled = np.where(size > 10, ticks * 10, ticks * 100)
    # Numbers about halfway between two texts need their exact value; others round the same when scaled.
    # Likewise those that round to -0.0, and those too large for a long integer.
    with np.errstate(invalid="ignore"):  # infinite numbers are told apart below
        halfway = np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6
    exact = ~(size < 1e18) | ((size <= 100) & (halfway | (np.signbit(ticks) & (scaled > -1))))
    whole = np.rint(np.where(exact | (size <= 100), 0.0, ticks)).astype(np.int64)
    place = np.rint(np.where(exact | (size > 100), 0.0, scaled)).astype(np.int64) + 1000
    small = pc.if_else(pa.array(size > 10), _TENTHS.take(pa.array(place)), _HUNDREDTHS.take(pa.array(place)))
    texts = pc.if_else(pa.array(size > 100), pc.cast(pa.array(whole), pa.string()), small)
    return pc.replace_with_mask(texts, pa.array(exact), pa.array([tick_text(float(t)) for t in ticks[exact]], pa.string()))


@F.arrow_udf(ArrayType(StringType()))
def tick_labels(ticks: pa.Array) -> pa.Array:
    texts = tick_texts(ticks.flatten().to_numpy(zero_copy_only=False))
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(ticks), 0))
    return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())]), texts, mask=ticks.is_null())


@F.pandas_udf(StringType())
def two_decimals(z: pd.Series) -> pd.Series:
    return z.map(lambda x: None if pd.isna(x) else fixed2_text(float(x)))


def even_ticks(zmin: Column, zmax: Column, symmetric: Column | bool, n: int = 9) -> Column:
    """``n`` colour-bar ticks.  Symmetric: (n-1)/2 steps from zmin up to 0,
    then the same count up to zmax; otherwise evenly spaced, last = zmax."""
    half = (n - 1) // 2
    steps = n - 1
    symmetric = F.lit(symmetric) if isinstance(symmetric, bool) else symmetric
    idx = F.sequence(F.lit(0), F.lit(n - 1))
    sym = F.transform(
        idx,
        lambda i: F.when(i < half, zmin + (i * (F.lit(0.0) - zmin)) / half)
        .when(i == half, F.lit(0.0))
        .otherwise(((i - half) * zmax) / half),
    )
    lin = F.transform(idx, lambda i: F.when(i == steps, zmax).otherwise(zmin + (i * (zmax - zmin)) / steps))
    return F.when(symmetric, sym).otherwise(lin)
