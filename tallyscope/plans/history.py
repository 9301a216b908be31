"""How published totals changed over time, as records arrived late and corrections were issued."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyscope.functions import sql_text
from tallyscope.functions.measures import as_double
from tallyscope.operators.corrections import UNIT_KEY, parsed_corrections
from tallyscope.sources.tables import coded_values, read_table

_MEASURE = "p0010001"


def _month(c: str) -> Column:
    return F.date_format(c, "yyyy-MM")


def monthly_winners(corrections: DataFrame) -> DataFrame:
    """Per corrected unit and month, the correction that holds at the month's end, and the one it replaces.

    Takes parsed corrections of one measure.  ``replaced`` is null for a unit's first one.
    """
    last = corrections.groupBy(*UNIT_KEY, _month("issued_at").alias("month")).agg(
        F.max_by("parsed", F.struct("issued_at", "correction_id")).alias("value")
    )
    return last.withColumn("replaced", F.lag("value").over(Window.partitionBy(*UNIT_KEY).orderBy("month")))


def dated_changes(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """What each period and month adds to the number of records, of corrected ones, of counts, and to the total.

    A record adds its delivered value in the month it was loaded.  A correction
    adds its difference from the value before it, in the month it was issued or,
    if the record came later, in that one.  Few records are corrected, so the
    join keeps few rows; all others are summed where they are read.
    """
    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(18,1)")
    loaded = records.select(
        "period", _month("loaded_at").alias("month"), F.lit(1).cast("bigint").alias("records"), none.alias("corrected"),
        F.col(_MEASURE).isNotNull().cast("bigint").alias("counts"), F.coalesce(_MEASURE, nothing).alias("total"),
    )
    wins = monthly_winners(corrections)
    first = F.col("replaced").isNull()
    fixed = records.join(wins, UNIT_KEY).select(
        "period", F.greatest(_month("loaded_at"), "month").alias("month"), none.alias("records"), first.cast("bigint").alias("corrected"),
        (first & F.col(_MEASURE).isNull()).cast("bigint").alias("counts"),
        (F.col("value") - F.coalesce("replaced", _MEASURE, nothing)).alias("total"),
    )
    # A correction's month is listed even if its unit has no record.
    issued = wins.select("period", "month", none.alias("records"), none.alias("corrected"), none.alias("counts"), nothing.alias("total"))
    sums = [F.sum(c).alias(c) for c in ("records", "corrected", "counts", "total")]
    return loaded.unionByName(fixed).unionByName(issued).groupBy("period", "month").agg(*sums)


def published_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period's total as it was known at the end of every month that changed it."""
    records = coded_values(spark, data_dir, keep=["period", "stusab", "logrecno", "loaded_at"])
    corrections = parsed_corrections(read_table(spark, data_dir, "count_corrections")).where(
        (F.col("measure") == _MEASURE) & F.col("parsed").isNotNull()
    )
    # One row per period and month is left here, whatever the number of records.
    by_month = Window.partitionBy("period").orderBy("month")
    known = dated_changes(records, corrections).select(
        "period", "month", *[F.sum(c).over(by_month).alias(c) for c in ("records", "corrected", "counts", "total")]
    )
    known = known.withColumn("total", F.when(F.col("counts") > 0, F.col("total")))
    return known.select(
        "period", "month", "records", "corrected", as_double("total").alias("total"),
        as_double(F.col("total") - F.lag("total").over(by_month)).alias("change"),
    )


# --------------------------------------------------------- plain-SQL statements

# Looks at every record anew for every month, as the definition puts it.
PUBLISHED_TOTALS_HISTORY_SQL = f"""
WITH r AS (SELECT *, {sql_text.parse("p0010001")} AS v, strftime(loaded_at, '%Y-%m') AS m FROM {sql_text.CODED}),
c AS (SELECT *, {sql_text.parse("value")} AS v, strftime(issued_at, '%Y-%m') AS m FROM {sql_text.CORRECTIONS}
      WHERE lower(measure) = 'p0010001' AND {sql_text.parse("value")} IS NOT NULL),
months AS (SELECT period, m FROM r UNION SELECT period, m FROM c),
fixed AS (SELECT months.period, months.m, c.stusab, c.logrecno, arg_max(c.v, (c.issued_at, c.correction_id)) AS v
          FROM months JOIN c ON c.period = months.period AND c.m <= months.m GROUP BY ALL),
known AS (SELECT months.period, months.m AS month, count(r.record_id) AS records, count(fixed.v) AS corrected,
                 sum(coalesce(fixed.v, r.v)) AS total
          FROM months LEFT JOIN r ON r.period = months.period AND r.m <= months.m
          LEFT JOIN fixed ON fixed.period = months.period AND fixed.m = months.m AND r.stusab = fixed.stusab AND r.logrecno = fixed.logrecno
          GROUP BY ALL)
SELECT period, month, records, corrected, CAST(total AS DOUBLE) AS total,
       CAST(total - lag(total) OVER (PARTITION BY period ORDER BY month) AS DOUBLE) AS change
FROM known
"""
