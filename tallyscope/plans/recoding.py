"""Labelled files turned into coded snapshots, for periods whose coded file is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.functions import sql_text
from tallyscope.functions.measures import MEASURES, P1_MEASURES, P2_MEASURES, parse_measure
from tallyscope.functions.text import folded_name
from tallyscope.operators.labelled import distinct_rows
from tallyscope.sources.reports import write_table_once
from tallyscope.sources.tables import CODED_IDENTIFIERS, CODED_TRAILERS, inputs, read_table
from tallyscope.sources.workspace import run_dir

#: Which table of counts each period's labelled file holds, its cells in measure order.
FILE_MEASURES: dict[int, tuple[str, ...]] = {2000: P1_MEASURES, 2010: P1_MEASURES, 2020: P2_MEASURES}
TOTALS = (P1_MEASURES[0], P2_MEASURES[0])


def with_geography(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Adds ``stusab``, ``region`` and ``division`` of the area that a row's ``label`` ends with, or nulls.

    The name is what follows the last comma, compared without regard to case
    and to the amount or kind of white space; of several areas of one name the
    first by ``stusab`` counts.
    """
    named = areas.groupBy(folded_name("area_name").alias("_area")).agg(F.min(F.struct("stusab", "region", "division")).alias("_found"))
    ends = rows.withColumn("_area", folded_name(F.substring_index("label", ",", -1)))
    return ends.join(named, "_area", "left").select(*rows.columns, "_found.*")


def cell_measures(headers: DataFrame) -> dict[int, dict[int, tuple[str, ...]]]:
    """Per period and header position, the measures that the cell there gives; the total gives that of both tables.

    The header table has one row per column of a file, so this is a few hundred names at most.
    """
    found: dict[int, dict[int, tuple[str, ...]]] = {}
    for row in headers.select("period", "position").where("position > 0").distinct().collect():
        measures = FILE_MEASURES.get(row.period, ())
        if row.position <= len(measures):
            found.setdefault(row.period, {})[row.position] = TOTALS if row.position == 1 else (measures[row.position - 1],)
    return found


def coded_layout(rows: DataFrame, measures: dict[int, dict[int, tuple[str, ...]]]) -> DataFrame:
    """Rows (with geography) in the columns of coded records, cells as delivered text.

    Counts that a period's file lacks are null.  The row's id serves as record
    number, and there is no load time.
    """
    cells = {m: F.lit(None).cast("string") for m in MEASURES}
    for period, positions in measures.items():
        for position, names in positions.items():
            for m in names:
                cells[m] = F.when(F.col("period") == period, F.get("cells", F.lit(position - 1))).otherwise(cells[m])
    number = F.col("row_id").cast("string")
    known = {
        "record_id": F.col("row_id"),
        "file_id": F.lit("labelled"),
        "chariter": F.lit("000"),
        "cifsn": F.lit("01"),
        "logrecno": F.lpad(number, F.greatest(F.length(number), F.lit(9)), F.lit("0")),
        "source_file": F.lit("labelled_rows"),
        "loaded_at": F.lit(None).cast("timestamp_ntz"),
    }
    columns = (*CODED_IDENTIFIERS, *MEASURES, *CODED_TRAILERS)
    return rows.select(*[(known | cells).get(c, F.col(c)).alias(c) for c in columns])


def coded_cells(rows: DataFrame, measures: dict[int, dict[int, tuple[str, ...]]]) -> DataFrame:
    """Rows (with geography) in long form: one row per cell and measure that it gives, its text parsed."""
    named = [
        F.struct(F.lit(period).alias("period"), F.lit(position - 1).alias("at"), F.array(*map(F.lit, names)).alias("names"))
        for period, positions in measures.items()
        for position, names in positions.items()
    ]
    names = rows.sparkSession.range(1).select(F.inline(F.array(*named)))
    keys = ["row_id", "period", "stusab", "region", "division"]
    cells = rows.select(*keys, F.posexplode("cells").alias("at", "text")).join(F.broadcast(names), ["period", "at"])
    return cells.select(*keys, F.explode("names").alias("measure"), parse_measure("text").alias("value"))


def run_recode_labelled(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the labelled rows as coded snapshots and return their counts in long form.

    ``out_dir`` receives ``coded_records.parquet``, with a folder per period,
    which every report on coded records reads, and ``unplaced``, the rows whose
    area was not found.
    """
    fingerprint = inputs(spark, data_dir, "labelled_rows", "labelled_headers", "areas")
    measures = cell_measures(read_table(spark, data_dir, "labelled_headers"))
    delivered = read_table(spark, data_dir, "labelled_rows").where(F.col("period").isin([*measures]))
    rows = with_geography(distinct_rows(delivered), read_table(spark, data_dir, "areas"))
    write_table_once(spark, coded_layout(rows, measures), f"{out_dir}/coded_records.parquet", fingerprint, partition_by=["period"])
    unplaced = rows.where("stusab IS NULL").select("row_id", "period", "label")
    write_table_once(spark, unplaced, f"{out_dir}/unplaced", fingerprint)
    return coded_cells(rows, measures)


def recode_labelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the labelled files under the measure names and geography of coded records."""
    return run_recode_labelled(spark, data_dir, run_dir(spark, "recode_labelled_snapshots"))


# --------------------------------------------------------- plain-SQL statements

_NAME = r"lower(trim(regexp_replace({}, '[\s\x{{0B}}\p{{Z}}\x{{85}}\x{{1c}}-\x{{1f}}]+', ' ', 'g')))"

RECODE_LABELLED_SNAPSHOTS_SQL = f"""
WITH a AS (SELECT {_NAME.format("area_name")} AS name, min_by((stusab, region, division), stusab) AS g FROM areas GROUP BY 1),
c AS (SELECT r.row_id, r.period, r.label, h.position AS n, {sql_text.parse("r.cells[h.position]")} AS value
      FROM {sql_text.LABELLED} r JOIN labelled_headers h ON h.period = r.period AND h.position BETWEEN 1 AND len(r.cells)),
m AS (SELECT *, CASE period WHEN 2020 THEN 'p002' ELSE 'p001' END || lpad(CAST(n AS VARCHAR), 4, '0') AS measure FROM c
      UNION ALL SELECT *, CASE period WHEN 2020 THEN 'p0010001' ELSE 'p0020001' END FROM c WHERE n = 1)
SELECT row_id, period, g[1] AS stusab, g[2] AS region, g[3] AS division, measure, value
FROM m LEFT JOIN a ON a.name = {_NAME.format("list_last(string_split(label, ','))")}
"""
