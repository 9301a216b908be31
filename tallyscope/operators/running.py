"""Running sums over groups of any size, split over tasks in the order of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Adds ``ahead``, the sum of ``value`` over earlier rows of the group, and ``total``, over all of them.

    ``order`` must tell the rows of a group apart.  Rows are first cut into even
    ranges of (group, order), so that a large group spans many ranges.  Each
    range is summed on its own; what earlier ranges of the group add comes from
    one small row per group and range.  The ranges are checkpointed, because
    cutting anew after a lost executor could place rows differently.
    """
    ranged = rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = ranged.groupBy(*group, "_range").agg(F.sum(value).alias("_sum"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *group, "_range", F.sum("_sum").over(earlier).alias("_before"), F.sum("_sum").over(whole).alias("total")
    )
    inside = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_inside", F.sum(value).over(inside)).join(ranges, [*group, "_range"])
    ahead = F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    return summed.select(*rows.columns, ahead.alias("ahead"), "total")
