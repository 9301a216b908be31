"""Iterative proportional fitting (raking) of an entity-by-category table to two margins.

The fitted table is ``seed[i, j] * r[i] * s[j]``.  Each iteration sets the
row factors ``r`` from the current column factors ``s`` (a row-wise
expression, so rows match their targets exactly) and runs one distributed
aggregate for the column sums.  Only the column factors (one number per
category) travel through the driver between iterations; the seed table stays
partitioned by entity and is checkpointed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_factor(seed_cols: Sequence[str], s: Sequence[float], row_target: str) -> Column:
    denom = F.lit(0.0)
    for c, sj in zip(seed_cols, s):
        denom = denom + F.col(c) * F.lit(float(sj))
    return F.col(row_target) / denom


def rake(
    wide: DataFrame,
    key: str,
    seed_cols: Sequence[str],
    row_target: str,
    col_targets: Sequence[float],
    tol: float = 1e-10,
    max_iter: int = 1000,
) -> DataFrame:
    """Fit ``seed_cols`` of ``wide`` (one row per entity) to row and column targets.

    ``row_target`` names the column holding each entity's target total;
    ``col_targets`` gives one target per seed column (their sum must equal
    the sum of the row targets).  Returns ``key`` and one fitted column per
    seed column, matching row targets exactly and column targets within
    relative ``tol``.
    """
    seed = wide.select(key, *[F.col(c).cast("double").alias(c) for c in seed_cols], F.col(row_target).cast("double").alias(row_target)).checkpoint()
    s = [1.0] * len(seed_cols)
    for _ in range(max_iter):
        r = _row_factor(seed_cols, s, row_target)
        sums = seed.agg(*[F.sum(F.col(c) * r).alias(c) for c in seed_cols]).first()
        col_sums = [float(sums[c] or 0.0) for c in seed_cols]
        err = max(
            abs(cs * sj - t) / t if t else abs(cs * sj) for cs, sj, t in zip(col_sums, s, col_targets)
        )
        if err <= tol:
            break
        s = [t / cs if cs else 0.0 for cs, t in zip(col_sums, col_targets)]
    else:
        raise ValueError(f"raking did not converge in {max_iter} iterations")
    r = _row_factor(seed_cols, s, row_target)
    return seed.select(key, *[(F.col(c) * r * F.lit(float(sj))).alias(c) for c, sj in zip(seed_cols, s)])
