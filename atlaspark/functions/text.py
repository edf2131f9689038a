"""Text cleaning and number parsing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent; anything else is junk.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Unicode white space.
SPACES = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` alone only removes spaces)."""
    return F.trim(as_col(c), F.lit(SPACES))


def is_blank(c: str | Column) -> Column:
    """Null, empty, or white space only."""
    c = as_col(c)
    return c.isNull() | (trim_ws(c) == "")


def not_blank(c: str | Column) -> Column:
    c = as_col(c)
    return c.isNotNull() & (trim_ws(c) != "")


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into SQL null."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    c = as_col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(c: str | Column) -> Column:
    """Parse trimmed text as a finite double; blank, NaN, infinity and junk give null."""
    t = trim_ws(c)
    return finite_or_null(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def parse_year(c: str | Column) -> Column:
    """A parsed number truncated toward zero, as an integer year."""
    return parse_number(c).try_cast("int")


def normalize_code(c: str | Column) -> Column:
    """Trim and upper-case an entity code; a blank code becomes null."""
    t = F.upper(trim_ws(c))
    return F.when(t != "", t)


def strip_outer_quotes(c: str | Column) -> Column:
    """Remove one pair of surrounding double quotes when both are present."""
    c = as_col(c)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def slug_part(c: str | Column) -> Column:
    """File-safe text: white-space runs become '_', then everything but
    letters, numbers, '_' and '-' is removed; null becomes 'unknown'."""
    c = F.coalesce(as_col(c), F.lit("unknown"))
    c = F.regexp_replace(c, r"(?U)\s+", "_")
    return F.regexp_replace(c, r"[^\p{L}\p{N}_-]", "")
