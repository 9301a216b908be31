"""Seats for areas and districts inside them, both in proportion to population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyscope.functions import sql_text
from tallyscope.functions.measures import as_double
from tallyscope.operators.running import running_sum
from tallyscope.operators.units import UNIT, unit_rows
from tallyscope.sources.tables import coded_values

_WHOLE = "decimal(38,0)"


def _whole_part(num: Column, den: Column) -> Column:
    """``num / den`` rounded down, for whole numbers from 0 up; exact."""
    return ((num - num % den).cast(_WHOLE) / den).cast(_WHOLE)


def apportion(totals: DataFrame, seats: int) -> DataFrame:
    """Adds ``seats`` to one row per ``period`` and ``stusab``, shared out by the method of equal proportions.

    ``totals`` holds a decimal ``total`` above 0 for each.  Every area gets one
    seat.  The (n+1)-th seat of an area is worth total^2 / (n (n+1)), and the
    seats that are left go to the largest values, ties to the area first in
    byte order.  Values are compared exactly: by their whole part, then by as
    many decimal places as two different fractions with such denominators may
    share.  Fewer seats than areas is an error.
    """
    places = len(str((seats * (seats + 1)) ** 2))
    areas = F.count(F.lit(1)).over(Window.partitionBy("period"))
    too_few = F.raise_error(F.lit(f"{seats} seats do not give every area one")).cast("int")
    offers = totals.withColumn("_first", F.when(areas <= seats, F.lit(0)).otherwise(too_few)).withColumn(
        "_held", F.explode(F.sequence("_first", F.lit(seats - 1)))
    )
    tenths = (F.col("total") * 10).cast(_WHOLE)
    squared = (tenths * tenths).cast(_WHOLE)
    shared_by = F.nullif(F.col("_held") * (F.col("_held") + 1), F.lit(0)).cast(_WHOLE)
    rest = (squared % shared_by * F.lit(10**places).cast(_WHOLE)).cast(_WHOLE)
    best_first = Window.partitionBy("period").orderBy(
        (F.col("_held") > 0).asc(), _whole_part(squared, shared_by).desc(), _whole_part(rest, shared_by).desc(), "stusab"
    )
    won = offers.withColumn("_place", F.row_number().over(best_first)).where(F.col("_place") <= seats)
    return won.groupBy(*totals.columns).agg(F.count(F.lit(1)).cast("int").alias("seats"))


def seat_apportionment(spark: SparkSession, data_dir: str, seats: int = 435) -> DataFrame:
    """An assembly's seats per area in each period, with the seats won or lost in ten years."""
    values = coded_values(spark, data_dir, where=F.col("stusab").isNotNull())
    totals = values.groupBy("period", "stusab").agg(F.sum("p0010001").alias("total")).where("total > 0")
    ten_years_ago = Window.partitionBy("stusab").orderBy("period").rangeBetween(-10, -10)
    return apportion(totals, seats).select(
        "period",
        "stusab",
        as_double("total").alias("total"),
        "seats",
        (F.col("seats") - F.first("seats").over(ten_years_ago)).alias("change"),
    )


def district_plan(spark: SparkSession, data_dir: str, period: int = 2020, districts: int = 10) -> DataFrame:
    """Units of each area, in record order, dealt into districts of nearly equal population.

    A unit belongs to the district in which its first inhabitant falls when the
    area's people are counted in record order and cut into equal parts.
    """
    counted = F.when(F.col("p0010001") > 0, F.col("p0010001")).otherwise(F.lit(0).cast("decimal(18,1)"))
    units = unit_rows(spark, data_dir, periods=[period]).groupBy(*UNIT).agg(F.sum(counted).alias("population"))
    placed = running_sum(units, ["stusab"], ["logrecno"], "population")
    ahead, total = ((F.col(c) * 10).cast(_WHOLE) for c in ("ahead", "total"))
    full = _whole_part((ahead * districts).cast(_WHOLE), F.nullif(total, F.lit(0).cast(_WHOLE))).cast("int")
    district = F.least(F.coalesce(full, F.lit(0)) + 1, F.lit(districts))
    return placed.select(*UNIT, as_double("population").alias("population"), district.alias("district"))


# --------------------------------------------------------- plain-SQL statements

SEAT_APPORTIONMENT_SQL = f"""
WITH t AS (SELECT period, stusab, sum({sql_text.parse("p0010001")}) AS total FROM {sql_text.CODED}
           WHERE stusab IS NOT NULL GROUP BY 1, 2 HAVING total > 0),
o AS (SELECT *, CAST(total * 10 AS HUGEINT) * CAST(total * 10 AS HUGEINT) AS sq, n * (n + 1) AS d
      FROM t, (SELECT unnest(range(0, 435)) AS n)),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY least(n, 1), CASE WHEN n > 0 THEN sq // d END DESC,
             CASE WHEN n > 0 THEN (sq % d) * 1000000000000 // d END DESC, stusab) AS place FROM o),
s AS (SELECT period, stusab, total, count(*) AS seats FROM r WHERE place <= 435 GROUP BY ALL)
SELECT s.period, s.stusab, CAST(s.total AS DOUBLE) AS total, s.seats, s.seats - b.seats AS change
FROM s LEFT JOIN s b ON b.stusab = s.stusab AND b.period = s.period - 10
"""

DISTRICT_PLAN_SQL = f"""
WITH u AS (SELECT stusab, logrecno, sum(greatest(coalesce({sql_text.parse("p0010001")}, 0), 0)) AS population
           FROM {sql_text.CODED} WHERE stusab IS NOT NULL AND period = 2020 GROUP BY 1, 2),
r AS (SELECT *, sum(population) OVER (PARTITION BY stusab) AS total,
             sum(population) OVER (PARTITION BY stusab ORDER BY logrecno) - population AS ahead FROM u)
SELECT stusab, logrecno, CAST(population AS DOUBLE) AS population,
       CASE WHEN total = 0 THEN 1 ELSE least(10, 1 + {sql_text.tenths("ahead")} * 10 // {sql_text.tenths("total")}) END AS district
FROM r
"""
