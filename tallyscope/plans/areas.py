"""Area-level reports on the coded snapshots.

An area is a ``stusab`` value compared exactly.  Every report here reads only
the columns it needs, parses measure text once, drops delivered copies with
one evenly spread shuffle on ``record_id`` and then aggregates per area with
map-side partial sums, so the hot area never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyscope.functions import sql_text
from tallyscope.functions.measures import (
    PERIODS,
    SINGLE_CATEGORIES,
    as_double,
    count_share,
    growth,
    linear_trend,
    share,
)
from tallyscope.operators.growth import (
    decliners,
    ranking,
    with_growth,
    with_projection,
    with_rank_desc,
)
from tallyscope.operators.panel import period_sum, present_in, to_panel
from tallyscope.sources.tables import coded_in_periods, coded_values, read_table
from tallyscope.sources.workspace import run_dir

P = PERIODS
POP = [f"pop_{p}" for p in P]


def _area_rows(spark: SparkSession, data_dir: str, measure: str = "p0010001") -> DataFrame:
    """Distinct records of a named area in the report periods, with ``value`` parsed."""
    return coded_values(
        spark,
        data_dir,
        measures=[measure],
        keep=["period", "stusab"],
        where=F.col("stusab").isNotNull() & coded_in_periods(P),
        rename={measure: "value"},
    )


def area_panel(spark: SparkSession, data_dir: str, measure: str = "p0010001") -> DataFrame:
    """Per area present in every period: ``pop_YYYY`` sums of ``measure`` (decimal)."""
    return to_panel(_area_rows(spark, data_dir, measure), ["stusab"])


def _doubles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: as_double(c) for c in cols})


def period_totals(spark: SparkSession, data_dir: str, measure: str = "p0010001") -> DataFrame:
    """Grand total of ``measure`` in each period, side by side in one row.

    Every row of a period counts, also those with no area or geography.
    """
    rows = coded_values(
        spark, data_dir, [measure], keep=["period"], where=coded_in_periods(P), rename={measure: "value"}
    )
    return rows.agg(*[as_double(period_sum("value", p)).alias(f"pop_{p}") for p in P])


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change per area between consecutive periods."""
    panel = with_growth(area_panel(spark, data_dir), [(P[0], P[1]), (P[1], P[2])])
    return _doubles(panel, POP).select(
        "stusab", "pop_2000", "pop_2010", "growth_2000_2010", "pop_2020", "growth_2010_2020"
    )


def trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test per area: the first decade's growth rate applied once more, beside the actual value."""
    panel = with_projection(area_panel(spark, data_dir))
    return _doubles(panel, POP).select("stusab", "pop_2000", "pop_2010", "projected_2020", "pop_2020")


def _overall_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = area_panel(spark, data_dir).withColumn("growth", growth("pop_2000", "pop_2020"))
    return _doubles(panel, POP)


_RANK_COLUMNS = ["stusab", "pop_2020", "pop_2010", "pop_2000", "growth", "position"]


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas by rounded first-to-last growth, fastest first, numbered from 1."""
    return ranking(_overall_growth(spark, data_dir), "growth", "stusab").select(*_RANK_COLUMNS)


def top_growth_areas(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` fastest-growing areas (a top-k report)."""
    return ranking(_overall_growth(spark, data_dir), "growth", "stusab", k=k).select(*_RANK_COLUMNS)


def declining_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas whose rounded first-to-last growth is below zero, steepest decline first."""
    return decliners(_overall_growth(spark, data_dir), "growth", "stusab").select(*_RANK_COLUMNS)


def decline_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declining areas with each decade's growth beside the overall growth."""
    panel = _overall_growth(spark, data_dir)
    panel = panel.withColumns(
        {"growth_2010_2020": growth("pop_2010", "pop_2020"), "growth_2000_2010": growth("pop_2000", "pop_2010")}
    )
    return decliners(panel, "growth", "stusab").select(*_RANK_COLUMNS, "growth_2010_2020", "growth_2000_2010")


def linear_trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area projected to 2030 on the least-squares line through its three values."""
    panel = area_panel(spark, data_dir)
    panel = panel.withColumn("projected_2030", linear_trend("pop_2000", "pop_2010", "pop_2020"))
    return _doubles(panel, POP).select("stusab", *POP, "projected_2030")


_REPORT_COLUMNS = [
    "stusab",
    *POP,
    "growth_2000_2010",
    "growth_2010_2020",
    "growth_2000_2020",
    "projected_2020",
    "growth_rank",
]


def area_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: totals per period, growth per step, a one-step projection and a growth rank."""
    panel = with_projection(with_growth(area_panel(spark, data_dir)))
    panel = with_rank_desc(panel, "growth_2000_2020", "growth_rank")
    return _doubles(panel, POP).select(*_REPORT_COLUMNS)


def run_growth_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the growth report's three tables under ``out_dir`` and return the per-area report.

    ``totals``: period totals over all rows, area-less rows included;
    ``ranking``: areas by overall growth descending (nulls last, ties by area);
    ``decliners``: areas with overall growth below zero, steepest first.
    The report is checkpointed once so the three outputs share one computation.
    """
    report = area_growth_report(spark, data_dir).checkpoint()
    period_totals(spark, data_dir).write.mode("errorifexists").parquet(f"{out_dir}/totals")
    ranking(report, "growth_2000_2020", "stusab").write.mode("errorifexists").parquet(f"{out_dir}/ranking")
    decliners(report, "growth_2000_2020", "stusab").write.mode("errorifexists").parquet(f"{out_dir}/decliners")
    return report


def growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth report job, writing into a fresh folder of the shared workspace."""
    return run_growth_report(spark, data_dir, run_dir(spark, "growth_report"))


def area_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of areas by total in 2010 and in 2020, and how many places each moved."""
    rows = coded_values(
        spark,
        data_dir,
        ["p0010001"],
        keep=["period", "stusab"],
        where=F.col("stusab").isNotNull() & coded_in_periods([2010, 2020]),
        rename={"p0010001": "value"},
    )
    panel = _doubles(to_panel(rows, ["stusab"], periods=[2010, 2020], prefix="total"), ["total_2010", "total_2020"])
    panel = with_rank_desc(panel, "total_2010", "rank_2010")
    panel = with_rank_desc(panel, "total_2020", "rank_2020")
    return panel.select(
        "stusab",
        "total_2010",
        "total_2020",
        "rank_2010",
        "rank_2020",
        (F.col("rank_2010") - F.col("rank_2020")).alias("rank_change"),
    )


def category_growth_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and single category: its count per period and its first-to-last growth."""
    rows = coded_values(
        spark,
        data_dir,
        SINGLE_CATEGORIES,
        keep=["period", "stusab"],
        where=F.col("stusab").isNotNull() & coded_in_periods(P),
    )
    sums = [period_sum(m, p).alias(f"{m}_{p}") for m in SINGLE_CATEGORIES for p in P]
    per_area = rows.groupBy("stusab").agg(*sums, *[present_in(p).alias(f"_has_{p}") for p in P])
    cells = [
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{p}").alias(f"pop_{p}") for p in P]) for m in SINGLE_CATEGORIES
    ]
    panel = per_area.where(" AND ".join(f"_has_{p}" for p in P)).select("stusab", F.inline(F.array(*cells)))
    panel = panel.withColumn("growth", growth("pop_2000", "pop_2020"))
    return _doubles(panel, POP).select("stusab", "measure", *POP, "growth")


def category_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each single category in its area's total per period, and its 2010-2020 change in points."""
    rows = coded_values(
        spark,
        data_dir,
        ["p0010001", *SINGLE_CATEGORIES],
        keep=["period", "stusab"],
        where=F.col("stusab").isNotNull() & coded_in_periods(P),
    )
    aggs = []
    for p in P:
        aggs.append(period_sum("p0010001", p).alias(f"t_{p}"))
        aggs.extend(period_sum(m, p).alias(f"{m}_{p}") for m in SINGLE_CATEGORIES)
    per_area = rows.groupBy("stusab").agg(*aggs)
    long = per_area.select(
        "stusab",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        *[share(f"{m}_{p}", f"t_{p}").alias(f"share_{p}") for p in P],
                    )
                    for m in SINGLE_CATEGORIES
                ]
            )
        ).alias("s"),
    ).select("stusab", "s.*")
    return long.withColumn("change_2010_2020", F.round(F.col("share_2020") - F.col("share_2010"), 1))


def _area_period_share(
    spark: SparkSession, data_dir: str, whole: str, part: str, whole_name: str, part_name: str
) -> DataFrame:
    rows = coded_values(spark, data_dir, [whole, part], keep=["period", "stusab"], where=F.col("stusab").isNotNull())
    sums = rows.groupBy("period", "stusab").agg(F.sum(whole).alias("_w"), F.sum(part).alias("_p"))
    return sums.select(
        "period",
        "stusab",
        as_double("_w").alias(whole_name),
        as_double("_p").alias(part_name),
        share("_p", "_w").alias("share"),
    )


def multi_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and period, the share of people counted in two or more categories."""
    return _area_period_share(spark, data_dir, "p0010001", "p0010009", "total", "multi")


def origin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and period, the share of the set-apart origin group in the second table's total."""
    return _area_period_share(spark, data_dir, "p0020001", "p0020002", "total", "origin")


def single_measure_total(
    spark: SparkSession, data_dir: str, period: int = 2000, measure: str = "p0010003"
) -> DataFrame:
    """Total of one measure in one period, as exactly one row."""
    measure = measure.lower()
    rows = coded_values(
        spark, data_dir, [measure], keep=["period"], where=F.col("period") == period, rename={measure: "value"}
    )
    return rows.agg(as_double(F.sum("value")).alias("total")).select(
        F.lit(period).cast("int").alias("period"), F.lit(measure).alias("measure"), "total"
    )


def region_totals(spark: SparkSession, data_dir: str, region: str = "Northeast") -> DataFrame:
    """Period totals of one region, labelled with its name; one row even when nothing matches."""
    return _zone_slice_totals(spark, data_dir, F.col("region") == region, region)


def division_totals(
    spark: SparkSession, data_dir: str, division: str = "West_South_Central", name: str = "Southwest"
) -> DataFrame:
    """Period totals of one division under a zone name."""
    return _zone_slice_totals(spark, data_dir, F.col("division") == division, name)


def merged_division_totals(
    spark: SparkSession,
    data_dir: str,
    divisions: Sequence[str] = ("East_South_Central", "South_Atlantic"),
    name: str = "Southeast",
) -> DataFrame:
    """Period totals over several divisions as one zone; an empty division adds nothing."""
    return _zone_slice_totals(spark, data_dir, F.col("division").isin(list(divisions)), name)


def _zone_slice_totals(spark: SparkSession, data_dir: str, member, name: str) -> DataFrame:
    rows = coded_values(
        spark,
        data_dir,
        ["p0010001"],
        keep=["period"],
        where=member & coded_in_periods(P),
        rename={"p0010001": "value"},
    )
    return rows.agg(*[as_double(period_sum("value", p)).alias(f"pop_{p}") for p in P]).withColumn(
        "zone", F.lit(name)
    )


def strict_merged_zone_totals(
    spark: SparkSession,
    data_dir: str,
    first: str = "East_South_Central",
    second: str = "South_Atlantic",
    name: str = "Southeast",
) -> DataFrame:
    """Sum of two division totals per period, null when either division has no value."""
    rows = coded_values(
        spark,
        data_dir,
        ["p0010001"],
        keep=["period", "division"],
        where=F.col("division").isin([first, second]) & coded_in_periods(P),
        rename={"p0010001": "value"},
    )
    aggs = []
    for p in P:
        in_p = F.col("period") == p
        a = F.sum(F.when(in_p & (F.col("division") == first), F.col("value")))
        b = F.sum(F.when(in_p & (F.col("division") == second), F.col("value")))
        aggs.append(as_double(a + b).alias(f"pop_{p}"))
    return rows.agg(*aggs).withColumn("zone", F.lit(name))


def late_arrivals(
    spark: SparkSession, data_dir: str, cutoff_month: int = 9, cutoff_day: int = 1
) -> DataFrame:
    """Per period and area, records loaded at or after the release cutoff.

    The cutoff is 00:00 of ``cutoff_month``/``cutoff_day`` in the year after
    the period.
    """
    rows = read_table(spark, data_dir, "coded_records").where(F.col("stusab").isNotNull())
    rows = rows.select("record_id", "period", "stusab", "loaded_at").dropDuplicates(["record_id"])
    cutoff = F.make_timestamp_ntz(F.col("period") + 1, F.lit(cutoff_month), F.lit(cutoff_day), F.lit(0), F.lit(0), F.lit(0))
    sums = rows.groupBy("period", "stusab").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("loaded_at") >= cutoff).alias("late")
    )
    return sums.withColumn("late_share", count_share("late", "records"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and area (null area included), records delivered more than once and the surplus rows."""
    rows = read_table(spark, data_dir, "coded_records").select("record_id", "period", "stusab")
    per_record = rows.groupBy("record_id", "period", "stusab").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_record.where(F.col("n") > 1)
    return repeated.groupBy("period", "stusab").agg(
        F.count(F.lit(1)).alias("repeated_records"), F.sum(F.col("n") - 1).alias("extra_rows")
    )


def approx_distinct_units(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct units per area and period (HyperLogLog++, relative error ``rsd``).

    Copies and repeats do not change a distinct count, so no de-duplication
    is needed; sketches merge map-side, so the hot area costs nothing extra.
    """
    rows = read_table(spark, data_dir, "coded_records").where(F.col("stusab").isNotNull())
    return rows.groupBy("period", "stusab").agg(F.approx_count_distinct("logrecno", rsd).alias("units"))


def _geography_growth(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    rows = coded_values(
        spark,
        data_dir,
        ["p0010001"],
        keep=["period", level],
        where=F.col(level).isNotNull() & coded_in_periods(P),
        rename={"p0010001": "value"},
    )
    panel = with_growth(to_panel(rows, [level]))
    return _doubles(panel, POP).select(level, *POP, "growth_2000_2010", "growth_2010_2020", "growth_2000_2020")


def region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region (text exactly as stored) present in every period: totals and growth between periods."""
    return _geography_growth(spark, data_dir, "region")


def division_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division (text exactly as stored) present in every period: totals and growth between periods."""
    return _geography_growth(spark, data_dir, "division")


# --------------------------------------------------------- plain-SQL statements
# Plain-SQL statements of what the area reports return, over the raw tables.

_AREAS = sql_text.area_panel_sql()

PERIOD_TOTALS_SQL = f"""
SELECT CAST(sum(CASE WHEN period = 2000 THEN v END) AS DOUBLE) AS pop_2000,
       CAST(sum(CASE WHEN period = 2010 THEN v END) AS DOUBLE) AS pop_2010,
       CAST(sum(CASE WHEN period = 2020 THEN v END) AS DOUBLE) AS pop_2020
FROM (SELECT period, {sql_text.parse('p0010001')} AS v FROM {sql_text.CODED})
"""

PERIOD_GROWTH_SQL = f"""
SELECT stusab, pop_2000, pop_2010, {sql_text.growth('pop_2000', 'pop_2010')} AS growth_2000_2010,
       pop_2020, {sql_text.growth('pop_2010', 'pop_2020')} AS growth_2010_2020
FROM ({_AREAS})
"""

TREND_PROJECTION_SQL = f"""
SELECT stusab, pop_2000, pop_2010, {sql_text.projection('pop_2000', 'pop_2010')} AS projected_2020, pop_2020
FROM ({_AREAS})
"""

GROWTH_RANKING_SQL = f"""
SELECT stusab, pop_2020, pop_2010, pop_2000, growth,
       CAST(row_number() OVER (ORDER BY growth DESC NULLS LAST, stusab) AS INTEGER) AS position
FROM (SELECT *, {sql_text.growth('pop_2000', 'pop_2020')} AS growth FROM ({_AREAS}))
ORDER BY position
"""

TOP_GROWTH_AREAS_SQL = f"SELECT * FROM ({GROWTH_RANKING_SQL}) WHERE position <= 20 ORDER BY position"

DECLINING_ENTITIES_SQL = f"""
SELECT stusab, pop_2020, pop_2010, pop_2000, growth,
       CAST(row_number() OVER (ORDER BY growth, stusab) AS INTEGER) AS position
FROM (SELECT *, {sql_text.growth('pop_2000', 'pop_2020')} AS growth FROM ({_AREAS}))
WHERE growth < 0
ORDER BY position
"""

DECLINE_BY_PERIOD_SQL = f"""
SELECT stusab, pop_2020, pop_2010, pop_2000, growth,
       CAST(row_number() OVER (ORDER BY growth, stusab) AS INTEGER) AS position,
       {sql_text.growth('pop_2010', 'pop_2020')} AS growth_2010_2020,
       {sql_text.growth('pop_2000', 'pop_2010')} AS growth_2000_2010
FROM (SELECT *, {sql_text.growth('pop_2000', 'pop_2020')} AS growth FROM ({_AREAS}))
WHERE growth < 0
ORDER BY position
"""

LINEAR_TREND_PROJECTION_SQL = f"""
SELECT stusab, pop_2000, pop_2010, pop_2020, {sql_text.trend('pop_2000', 'pop_2010', 'pop_2020')} AS projected_2030
FROM ({_AREAS})
"""


def _slice_sql(member: str, zone: str) -> str:
    return f"""
SELECT CAST(sum(CASE WHEN period = 2000 THEN v END) AS DOUBLE) AS pop_2000,
       CAST(sum(CASE WHEN period = 2010 THEN v END) AS DOUBLE) AS pop_2010,
       CAST(sum(CASE WHEN period = 2020 THEN v END) AS DOUBLE) AS pop_2020,
       '{zone}' AS zone
FROM (SELECT period, {sql_text.parse('p0010001')} AS v FROM {sql_text.CODED} WHERE {member})
"""


REGION_TOTALS_SQL = _slice_sql("region = 'Northeast'", "Northeast")
DIVISION_TOTALS_SQL = _slice_sql("division = 'West_South_Central'", "Southwest")
MERGED_DIVISION_TOTALS_SQL = _slice_sql("division IN ('East_South_Central', 'South_Atlantic')", "Southeast")

STRICT_MERGED_ZONE_TOTALS_SQL = f"""
SELECT {', '.join(
    f"CAST(sum(CASE WHEN period = {p} AND division = 'East_South_Central' THEN v END)"
    f" + sum(CASE WHEN period = {p} AND division = 'South_Atlantic' THEN v END) AS DOUBLE) AS pop_{p}"
    for p in PERIODS)},
       'Southeast' AS zone
FROM (SELECT period, division, {sql_text.parse('p0010001')} AS v FROM {sql_text.CODED})
"""

SINGLE_MEASURE_TOTAL_SQL = f"""
SELECT 2000 AS period, 'p0010003' AS measure, CAST(sum({sql_text.parse('p0010003')}) AS DOUBLE) AS total
FROM {sql_text.CODED} WHERE period = 2000
"""


def _geography_growth_sql(level: str) -> str:
    return f"""
SELECT {level}, pop_2000, pop_2010, pop_2020,
       {sql_text.growth('pop_2000', 'pop_2010')} AS growth_2000_2010,
       {sql_text.growth('pop_2010', 'pop_2020')} AS growth_2010_2020,
       {sql_text.growth('pop_2000', 'pop_2020')} AS growth_2000_2020
FROM (
  SELECT {level},
         CAST(sum(CASE WHEN period = 2000 THEN v END) AS DOUBLE) AS pop_2000,
         CAST(sum(CASE WHEN period = 2010 THEN v END) AS DOUBLE) AS pop_2010,
         CAST(sum(CASE WHEN period = 2020 THEN v END) AS DOUBLE) AS pop_2020
  FROM (SELECT period, {level}, {sql_text.parse('p0010001')} AS v FROM {sql_text.CODED} WHERE {level} IS NOT NULL)
  GROUP BY {level}
  HAVING count(*) FILTER (WHERE period = 2000) > 0 AND count(*) FILTER (WHERE period = 2010) > 0
     AND count(*) FILTER (WHERE period = 2020) > 0)
"""


REGION_GROWTH_SQL = _geography_growth_sql("region")
DIVISION_GROWTH_SQL = _geography_growth_sql("division")


def _area_share_sql(whole: str, part: str, whole_name: str, part_name: str) -> str:
    return f"""
SELECT period, stusab, CAST(w AS DOUBLE) AS {whole_name}, CAST(p AS DOUBLE) AS {part_name},
       {sql_text.share('p', 'w')} AS share
FROM (SELECT period, stusab, sum({sql_text.parse(whole)}) AS w, sum({sql_text.parse(part)}) AS p
      FROM {sql_text.CODED} WHERE stusab IS NOT NULL GROUP BY period, stusab)
"""


MULTI_CATEGORY_SHARE_SQL = _area_share_sql("p0010001", "p0010009", "total", "multi")
ORIGIN_SHARE_SQL = _area_share_sql("p0020001", "p0020002", "total", "origin")

LATE_ARRIVALS_SQL = f"""
SELECT period, stusab, count(*) AS records,
       count(*) FILTER (WHERE loaded_at >= make_timestamp(period + 1, 9, 1, 0, 0, 0)) AS late,
       {sql_text.share('count(*) FILTER (WHERE loaded_at >= make_timestamp(period + 1, 9, 1, 0, 0, 0))', 'count(*)')}
         AS late_share
FROM {sql_text.CODED} WHERE stusab IS NOT NULL
GROUP BY period, stusab
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT period, stusab, count(*) AS repeated_records, sum(n - 1) AS extra_rows
FROM (SELECT record_id, period, stusab, count(*) AS n FROM coded_records GROUP BY ALL HAVING count(*) > 1)
GROUP BY period, stusab
"""

AREA_RANK_CHANGE_SQL = f"""
SELECT stusab, total_2010, total_2020,
       CAST(CASE WHEN total_2010 IS NOT NULL THEN rank() OVER (PARTITION BY total_2010 IS NULL ORDER BY total_2010 DESC) END AS INTEGER) AS rank_2010,
       CAST(CASE WHEN total_2020 IS NOT NULL THEN rank() OVER (PARTITION BY total_2020 IS NULL ORDER BY total_2020 DESC) END AS INTEGER) AS rank_2020,
       rank_2010 - rank_2020 AS rank_change
FROM (
  SELECT stusab,
         CAST(sum(CASE WHEN period = 2010 THEN v END) AS DOUBLE) AS total_2010,
         CAST(sum(CASE WHEN period = 2020 THEN v END) AS DOUBLE) AS total_2020
  FROM (SELECT period, stusab, {sql_text.parse('p0010001')} AS v FROM {sql_text.CODED} WHERE stusab IS NOT NULL)
  GROUP BY stusab
  HAVING count(*) FILTER (WHERE period = 2010) > 0 AND count(*) FILTER (WHERE period = 2020) > 0)
"""

GROWTH_REPORT_SQL = f"""
SELECT stusab, pop_2000, pop_2010, pop_2020,
       {sql_text.growth('pop_2000', 'pop_2010')} AS growth_2000_2010,
       {sql_text.growth('pop_2010', 'pop_2020')} AS growth_2010_2020,
       g AS growth_2000_2020,
       {sql_text.projection('pop_2000', 'pop_2010')} AS projected_2020,
       CAST(CASE WHEN g IS NOT NULL THEN rank() OVER (PARTITION BY g IS NULL ORDER BY g DESC) END AS INTEGER) AS growth_rank
FROM (SELECT *, {sql_text.growth('pop_2000', 'pop_2020')} AS g FROM ({_AREAS}))
"""


def area_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's share of the grand first-measure total per period, in percent.

    The grand total covers every row of the period, area-less rows included,
    so shares of named areas need not add up to 100.
    """
    rows = coded_values(
        spark, data_dir, ["p0010001"], keep=["period", "stusab"], where=coded_in_periods(P), rename={"p0010001": "value"}
    )
    per_area = rows.groupBy("period", "stusab").agg(F.sum("value").alias("_a"))
    grand = F.sum("_a").over(Window.partitionBy("period"))  # one row per area: small
    return per_area.withColumn("_g", grand.cast("decimal(28,1)")).where(F.col("stusab").isNotNull()).select(
        "period",
        "stusab",
        as_double("_a").alias("total"),
        as_double("_g").alias("grand_total"),
        share("_a", "_g").alias("share"),
    )


AREA_SHARE_OF_TOTAL_SQL = f"""
WITH r AS (SELECT period, stusab, {sql_text.parse('p0010001')} AS v FROM {sql_text.CODED})
SELECT a.period, a.stusab, CAST(a.t AS DOUBLE) AS total, CAST(g.t AS DOUBLE) AS grand_total,
       {sql_text.share('a.t', 'g.t')} AS share
FROM (SELECT period, stusab, sum(v) AS t FROM r WHERE stusab IS NOT NULL GROUP BY ALL) a
LEFT JOIN (SELECT period, sum(v) AS t FROM r GROUP BY period) g ON g.period = a.period
"""

_CATEGORY_LONG = f"""
SELECT period, stusab, measure, v FROM (
  SELECT period, stusab, {", ".join(f"{sql_text.parse(m)} AS {m}" for m in SINGLE_CATEGORIES)}
  FROM {sql_text.CODED} WHERE stusab IS NOT NULL AND period IN (2000, 2010, 2020))
UNPIVOT INCLUDE NULLS (v FOR measure IN ({", ".join(SINGLE_CATEGORIES)}))
"""

CATEGORY_GROWTH_BY_AREA_SQL = f"""
SELECT stusab, measure, pop_2000, pop_2010, pop_2020, {sql_text.growth('pop_2000', 'pop_2020')} AS growth
FROM (
  SELECT stusab, measure,
         CAST(sum(CASE WHEN period = 2000 THEN v END) AS DOUBLE) AS pop_2000,
         CAST(sum(CASE WHEN period = 2010 THEN v END) AS DOUBLE) AS pop_2010,
         CAST(sum(CASE WHEN period = 2020 THEN v END) AS DOUBLE) AS pop_2020
  FROM ({_CATEGORY_LONG})
  GROUP BY stusab, measure
  HAVING count(*) FILTER (WHERE period = 2000) > 0 AND count(*) FILTER (WHERE period = 2010) > 0
     AND count(*) FILTER (WHERE period = 2020) > 0)
"""

CATEGORY_SHARE_CHANGE_SQL = f"""
WITH t AS (
  SELECT stusab, {", ".join(f"sum(CASE WHEN period = {p} THEN {sql_text.parse('p0010001')} END) AS t{p}" for p in PERIODS)}
  FROM {sql_text.CODED} WHERE stusab IS NOT NULL AND period IN (2000, 2010, 2020) GROUP BY stusab),
c AS (
  SELECT stusab, measure, {", ".join(f"sum(CASE WHEN period = {p} THEN v END) AS c{p}" for p in PERIODS)}
  FROM ({_CATEGORY_LONG}) GROUP BY stusab, measure),
s AS (
  SELECT c.stusab, c.measure, {", ".join(f"{sql_text.share(f'c.c{p}', f't.t{p}')} AS share_{p}" for p in PERIODS)}
  FROM c JOIN t ON t.stusab = c.stusab)
SELECT stusab, measure, share_2000, share_2010, share_2020, round(share_2020 - share_2010, 1) AS change_2010_2020
FROM s
"""
