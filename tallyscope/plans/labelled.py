"""Jobs on the labelled snapshots: long cells, totals and growth keyed by unit or area name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.functions import sql_text
from tallyscope.functions.measures import PERIODS, as_double, growth
from tallyscope.functions.text import area_of_label
from tallyscope.operators.growth import decliners, ranking, with_growth, with_projection
from tallyscope.operators.labelled import cells_under, long_cells, total_cells
from tallyscope.operators.panel import period_sum, to_panel
from tallyscope.sources.reports import write_table_once
from tallyscope.sources.tables import inputs, read_table
from tallyscope.sources.workspace import run_dir

P = PERIODS
POP = [f"pop_{p}" for p in P]


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "labelled_rows"), read_table(spark, data_dir, "labelled_headers")


def labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows as long cells named by their own period's header."""
    rows, headers = _tables(spark, data_dir)
    out = long_cells(rows, headers)
    return out.select(
        F.col("row_id").cast("bigint"),
        F.col("period").cast("int"),
        "label",
        "position",
        "header",
        as_double("value").alias("value"),
    )


def run_ingest_labelled(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the long cells as a table partitioned by period and return it."""
    write_table_once(
        spark, labelled_cells(spark, data_dir), f"{out_dir}/cells", inputs(spark, data_dir, "labelled_rows", "labelled_headers"), partition_by=["period"]
    )
    stored = spark.read.parquet(f"{out_dir}/cells")
    return stored.select("row_id", F.col("period").cast("int").alias("period"), "label", "position", "header", "value")


def ingest_labelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled ingest job, writing into a fresh folder of the shared workspace."""
    return run_ingest_labelled(spark, data_dir, run_dir(spark, "ingest_labelled_snapshots"))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, headers = _tables(spark, data_dir)
    return total_cells(rows, headers)


def labelled_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total of the ``total`` column per period, side by side in one row."""
    return _totals(spark, data_dir).agg(*[as_double(period_sum("value", p)).alias(f"pop_{p}") for p in P])


_REPORT = ["label", *POP, "growth_2000_2010", "growth_2010_2020", "growth_2000_2020", "projected_2020"]


def labelled_unit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit name (compared exactly) present in every period: totals, growth and a projection."""
    panel = to_panel(_totals(spark, data_dir), ["label"])
    panel = with_projection(with_growth(panel))
    return panel.withColumns({c: as_double(c) for c in POP}).select(*_REPORT)


def run_labelled_growth_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write period totals, the growth ranking and the decliners; return the per-unit report.

    Units grow with the data, so rankings are numbered with the distributed
    range sort rather than a single global window.
    """
    report = labelled_unit_report(spark, data_dir).checkpoint()
    labelled_period_totals(spark, data_dir).write.mode("errorifexists").parquet(f"{out_dir}/totals")
    ranking(report, "growth_2000_2020", "label", bounded=False).write.mode("errorifexists").parquet(
        f"{out_dir}/ranking"
    )
    decliners(report, "growth_2000_2020", "label", bounded=False).select(
        "label", *POP, "growth_2000_2020", "growth_2000_2010", "growth_2010_2020", "position"
    ).write.mode("errorifexists").parquet(f"{out_dir}/decliners")
    return report


def labelled_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled growth report job, writing into a fresh folder of the shared workspace."""
    return run_labelled_growth_report(spark, data_dir, run_dir(spark, "labelled_growth_report"))


def labelled_area_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of the labelled totals per area, units grouped by the area name ending their label."""
    cells = _totals(spark, data_dir).withColumn("area", area_of_label("label"))
    panel = to_panel(cells, ["area"]).withColumn("growth_2000_2020", growth("pop_2000", "pop_2020"))
    return panel.withColumns({c: as_double(c) for c in POP}).select("area", *POP, "growth_2000_2020")


def origin_group_total(
    spark: SparkSession, data_dir: str, include: str = "Marrow", exclude: str = "Not"
) -> DataFrame:
    """Per period of the header table, the total of cells whose header names ``include`` but not ``exclude``.

    Both tests are case-sensitive substring tests on the raw header; a period
    with no such header gets a null total.
    """
    rows, headers = _tables(spark, data_dir)
    chosen = F.col("header").contains(include) & ~F.col("header").contains(exclude)
    sums = cells_under(rows, headers, chosen).groupBy("period").agg(F.sum("value").alias("total"))
    periods = headers.select(F.col("period").cast("int").alias("period")).distinct()
    return periods.join(sums, "period", "left").select("period", as_double("total").alias("total"))


# --------------------------------------------------------- plain-SQL statements

_TOTAL_CELLS = f"""
SELECT r.row_id, r.period, r.label, {sql_text.parse('r.cells[t.position]')} AS v
FROM {sql_text.LABELLED} r
JOIN (SELECT period, position FROM labelled_headers WHERE header = 'total') t ON t.period = r.period
"""

LABELLED_PERIOD_TOTALS_SQL = f"""
SELECT CAST(sum(CASE WHEN period = 2000 THEN v END) AS DOUBLE) AS pop_2000,
       CAST(sum(CASE WHEN period = 2010 THEN v END) AS DOUBLE) AS pop_2010,
       CAST(sum(CASE WHEN period = 2020 THEN v END) AS DOUBLE) AS pop_2020
FROM ({_TOTAL_CELLS})
"""


def _panel_sql(key: str, key_expr: str) -> str:
    return f"""
SELECT {key},
       CAST(sum(CASE WHEN period = 2000 THEN v END) AS DOUBLE) AS pop_2000,
       CAST(sum(CASE WHEN period = 2010 THEN v END) AS DOUBLE) AS pop_2010,
       CAST(sum(CASE WHEN period = 2020 THEN v END) AS DOUBLE) AS pop_2020
FROM (SELECT {key_expr} AS {key}, period, v FROM ({_TOTAL_CELLS}))
GROUP BY {key}
HAVING count(*) FILTER (WHERE period = 2000) > 0 AND count(*) FILTER (WHERE period = 2010) > 0
   AND count(*) FILTER (WHERE period = 2020) > 0
"""


LABELLED_GROWTH_REPORT_SQL = f"""
SELECT label, pop_2000, pop_2010, pop_2020,
       {sql_text.growth('pop_2000', 'pop_2010')} AS growth_2000_2010,
       {sql_text.growth('pop_2010', 'pop_2020')} AS growth_2010_2020,
       {sql_text.growth('pop_2000', 'pop_2020')} AS growth_2000_2020,
       {sql_text.projection('pop_2000', 'pop_2010')} AS projected_2020
FROM ({_panel_sql('label', 'label')})
"""

_AREA_OF_LABEL = (
    "regexp_replace(regexp_extract(label, '([^,]*)$', 1), "
    "'^[\\s\\x{0B}\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+|[\\s\\x{0B}\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+$', '', 'g')"
)

LABELLED_AREA_GROWTH_SQL = f"""
SELECT area, pop_2000, pop_2010, pop_2020, {sql_text.growth('pop_2000', 'pop_2020')} AS growth_2000_2020
FROM ({_panel_sql('area', _AREA_OF_LABEL)})
"""

ORIGIN_GROUP_TOTAL_SQL = f"""
SELECT p.period, CAST(s.total AS DOUBLE) AS total
FROM (SELECT DISTINCT CAST(period AS INTEGER) AS period FROM labelled_headers) p
LEFT JOIN (
  SELECT r.period, sum({sql_text.parse('r.cells[h.position]')}) AS total
  FROM {sql_text.LABELLED} r
  JOIN (SELECT period, position FROM labelled_headers WHERE header LIKE '%Marrow%' AND header NOT LIKE '%Not%') h
    ON h.period = r.period
  GROUP BY r.period) s ON s.period = p.period
"""
