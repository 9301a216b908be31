"""Period panels: one row per entity, one column per period.

A panel is a single grouped aggregate with one conditional sum and one
presence flag per period.  Spark plans it as a partial aggregate before the
shuffle, so a hot key costs one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.measures import PERIODS, col_of


def keys_present(keys: Sequence[str]) -> Column:
    """True when no key column is null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def period_sum(value: str | Column, period: int, period_col: str = "period") -> Column:
    """Sum of ``value`` over rows of one period; null when none is non-null."""
    return F.sum(F.when(F.col(period_col) == period, col_of(value)))


def present_in(period: int, period_col: str = "period") -> Column:
    """True when the group has at least one row in ``period``."""
    return F.bool_or(F.col(period_col) == period)


def to_panel(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    periods: Iterable[int] = PERIODS,
    prefix: str = "pop",
    require_all: bool = True,
    period_col: str = "period",
) -> DataFrame:
    """Pivot ``value`` by period into ``{prefix}_{period}`` sums per ``keys``.

    Rows with a null key are dropped, since a null key names no entity.  With
    ``require_all`` only entities with a row in every period are kept, even
    when their values are null.
    """
    periods = list(periods)
    keyed = df.where(keys_present(keys))
    aggs: list[Column] = []
    for p in periods:
        aggs.append(period_sum(value, p, period_col).alias(f"{prefix}_{p}"))
        aggs.append(present_in(p, period_col).alias(f"_has_{p}"))
    panel = keyed.groupBy(*keys).agg(*aggs)
    if require_all:
        for p in periods:
            panel = panel.where(F.col(f"_has_{p}"))
    return panel.drop(*[f"_has_{p}" for p in periods])


def align_snapshots(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    periods: Iterable[int] = PERIODS,
    prefix: str = "pop",
    period_col: str = "period",
) -> DataFrame:
    """Equi-join the per-period slices of ``df`` on ``keys``.

    Join semantics: an entity missing from any period is dropped, and
    several rows of one entity in a period multiply.  Use ``to_panel`` to sum
    repeats instead.
    """
    periods = list(periods)
    slices = [
        df.where((F.col(period_col) == p) & keys_present(keys))
        .select(*keys, F.col(value).alias(f"{prefix}_{p}"))
        for p in periods
    ]
    out = slices[0]
    for s in slices[1:]:
        out = out.join(s, list(keys), "inner")
    return out
