"""CSV exchange jobs: export snapshots as one headed CSV folder per period and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.sources.csv_files import (
    period_folder,
    read_labelled_period,
    read_periods,
    stack_by_name,
    write_by_period,
    write_labelled_period,
)
from tallyscope.sources.reports import next_version
from tallyscope.sources.tables import read_table
from tallyscope.sources.workspace import run_dir


def _periods_of(df: DataFrame) -> list[int]:
    """The distinct periods of a table: a handful of values, gathered by one small aggregate."""
    return sorted(r[0] for r in df.select("period").distinct().collect())


def run_csv_snapshot_roundtrip(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Export the coded records as one headed CSV folder per period, then read each back as text.

    Returns every row (copies kept) with ``record_id``, ``period``, ``stusab``
    and ``p0010001`` as text.  Padding inside values survives the trip; empty
    text comes back null, like a missing value.  A second export to ``out_dir``
    takes the place of the first (``latest_version`` names its folder).
    """
    records = read_table(spark, data_dir, "coded_records")
    folder = next_version(spark, out_dir)
    write_by_period(records, folder)
    back = read_periods(spark, folder, _periods_of(records))
    return back.select("record_id", "period", "stusab", "p0010001")


def csv_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coded CSV round trip, writing into a fresh folder of the shared workspace."""
    return run_csv_snapshot_roundtrip(spark, data_dir, run_dir(spark, "csv_snapshot_roundtrip"))


def run_labelled_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each period's labelled rows as headed CSV under its raw headers, then read all back.

    Each period folder is read on its own; its columns are renamed to bare
    header keys (no byte-order mark, white space, ``:`` or ``;``), prefixed with
    the table of counts they belong to, and the periods are stacked by those names.  The header table holds one row per
    period and position, so its per-period header lists are small enough to
    bring to the driver as column names.
    """
    rows = read_table(spark, data_dir, "labelled_rows").dropDuplicates(["row_id"])
    headers = read_table(spark, data_dir, "labelled_headers").select("period", "position", "header").collect()
    by_period: dict[int, dict[int, str]] = {}
    for r in headers:
        by_period.setdefault(int(r["period"]), {})[int(r["position"])] = r["header"]
    frames = []
    for period, names in sorted(by_period.items()):
        folder = period_folder(out_dir, period)
        write_labelled_period(rows.where(F.col("period") == period), names, folder)
        frames.append(read_labelled_period(spark, folder, period))
    return stack_by_name(frames)


def labelled_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled CSV round trip, writing into a fresh folder of the shared workspace."""
    return run_labelled_csv_roundtrip(spark, data_dir, run_dir(spark, "labelled_csv_roundtrip"))
