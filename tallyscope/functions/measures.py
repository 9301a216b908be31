"""Column expressions for count measures: parsing, growth, projection and shares.

All arithmetic stays in Spark's exact decimal types and is rounded half away
from zero with integer division, so results never depend on binary floating
point.  Every function returns a ``Column`` and can be used inside ``select``,
``agg`` or ``where``; nothing here runs a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The three snapshot periods, oldest first.  They are equally spaced, which the
# one-step projection assumes.
PERIODS: tuple[int, ...] = (2000, 2010, 2020)

# Type of one parsed count: one decimal place, as the snapshots deliver it.
VALUE_TYPE = DecimalType(18, 1)

# Characters stripped from both ends of measure text before it is parsed.
# Spark's cast already ignores ASCII white space; the no-break space is added.
_PAD = " \t\n\r\f\v\u00a0"

# Wide enough to read exponent forms such as 5.2500E+02 before rounding.
_READ_TYPE = DecimalType(38, 10)
_WHOLE = DecimalType(38, 0)


def _p1(i: int) -> str:
    return f"p001{i:04d}"


def _p2(i: int) -> str:
    return f"p002{i:04d}"


# Measure columns of the coded snapshots, in table order: P1 cells 1-71, then
# P2 cells 1-73.
P1_MEASURES: tuple[str, ...] = tuple(_p1(i) for i in range(1, 72))
P2_MEASURES: tuple[str, ...] = tuple(_p2(i) for i in range(1, 74))
MEASURES: tuple[str, ...] = P1_MEASURES + P2_MEASURES

# The six single-category counts of P1 (cells 3-8).
SINGLE_CATEGORIES: tuple[str, ...] = tuple(_p1(i) for i in range(3, 9))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_measure(c: str | Column) -> Column:
    """Measure text as ``decimal(18,1)``.

    The text is trimmed and read as a decimal number (sign, fraction and
    exponent allowed), then rounded half away from zero to one place.  Empty,
    null or malformed text (``1,204``, ``n/a``) gives null; so does a value too
    large for the type.

    Plain whole numbers, nearly every cell, take a fast integer cast; only the
    rest go through the wide decimal parse.
    """
    raw = col_of(c).cast("string")
    whole = raw.try_cast("long").try_cast(VALUE_TYPE)
    read = F.btrim(raw, F.lit(_PAD)).try_cast(_READ_TYPE)
    return F.coalesce(whole, F.round(read, 1).try_cast(VALUE_TYPE))


def _sign(x: Column) -> Column:
    return F.when(x < 0, F.lit(-1)).otherwise(F.lit(1))


def _tenths(x: Column) -> Column:
    """A value with at most one decimal place, as a whole number of tenths."""
    return (x * 10).cast(_WHOLE)


def rounded_quotient(num: Column, den: Column) -> Column:
    """``num / den`` for whole-number decimals, rounded half away from zero.

    Returns a whole ``decimal(38,0)``, exact at every size; null when ``den`` is
    zero or either side is null.
    """
    twice = F.nullif((F.abs(den) * 2).cast(_WHOLE), F.lit(0))
    upper = (F.abs(num) * 2 + F.abs(den)).cast(_WHOLE)
    whole = ((upper - upper % twice).cast(_WHOLE) / twice).cast(_WHOLE)
    return whole * _sign(num) * _sign(den)


def _tenths_to_double(q: Column) -> Column:
    return q.cast("double") / F.lit(10.0)


def growth(old: str | Column, new: str | Column) -> Column:
    """Percent change from ``old`` to ``new``, rounded half away from zero to one place.

    ``(new - old) / old * 100``, computed exactly; null when ``old`` is 0 or
    null, or ``new`` is null.  Returns a double.
    """
    o, n = _tenths(col_of(old)), _tenths(col_of(new))
    return _tenths_to_double(rounded_quotient((n - o) * 1000, o))


def projection(old: str | Column, new: str | Column) -> Column:
    """One more step at the old-to-new growth rate: ``new + (new - old) / old * new``.

    That equals ``new^2 / old``; rounded half away from zero to one place, null
    when ``old`` is 0 or null, or ``new`` is null.  Returns a double.
    """
    o, n = _tenths(col_of(old)), _tenths(col_of(new))
    return _tenths_to_double(rounded_quotient(n * n, o))


def share(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to one place; null on a 0 or null whole."""
    p, w = _tenths(col_of(part)), _tenths(col_of(whole))
    return _tenths_to_double(rounded_quotient(p * 1000, w))


def count_share(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` for integer counts, rounded half away from zero to one place."""
    p = col_of(part).cast(_WHOLE)
    w = col_of(whole).cast(_WHOLE)
    return _tenths_to_double(rounded_quotient(p * 1000, w))


def linear_trend(a: str | Column, b: str | Column, c: str | Column) -> Column:
    """Value one step past ``c`` on the least-squares line through three equally spaced points.

    ``(a + b + c) / 3 + (c - a)``, i.e. ``(4c + b - 2a) / 3``, rounded half away
    from zero to one place; null if any point is null.
    """
    ta, tb, tc = _tenths(col_of(a)), _tenths(col_of(b)), _tenths(col_of(c))
    return _tenths_to_double(rounded_quotient(tc * 4 + tb - ta * 2, F.lit(3).cast(_WHOLE)))


def as_double(c: str | Column) -> Column:
    return col_of(c).cast("double")


def decimal_text(c: str | Column) -> Column:
    """A decimal total rendered as text with its scale, such as ``14604.0``."""
    return col_of(c).cast("string")
