"""Headed CSV exchange of snapshots, one folder per period.

Periods are written in one job (one sub-folder each) and read back one folder
at a time with every column as text.  Folders are combined by column name,
never by position, because headers can differ from period to period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.sources.reports import unsorted_partitions

# Keep padding inside values, and write empty text like a missing value.
_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}
_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PART = "part_period"


def write_by_period(df: DataFrame, path: str, period_col: str = "period", compression: str = "none") -> None:
    """Write ``df`` as headed CSV, one sub-folder per period, all columns inside each file."""
    writer = df.withColumn(_PART, F.col(period_col)).write.mode("errorifexists").options(**_WRITE_OPTIONS, compression=compression)
    with unsorted_partitions(df.sparkSession):
        writer.partitionBy(_PART).csv(path)


def period_folder(path: str, period: int) -> str:
    return f"{path.rstrip('/')}/{_PART}={period}"


def read_period_text(spark: SparkSession, folder: str) -> DataFrame:
    """One period folder with every column read as text."""
    return spark.read.options(**_READ_OPTIONS).csv(folder)


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_periods(spark: SparkSession, path: str, periods: Sequence[int]) -> DataFrame:
    """Read each period folder on its own and stack them by column name."""
    return stack_by_name([read_period_text(spark, period_folder(path, p)) for p in periods])


def header_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The label dictionary held in the first line of a CSV file: ``position`` and ``label``."""
    header = spark.read.option("header", "false").csv(path).limit(1)
    return header.select(F.posexplode(F.array(*header.columns)).alias("position", "label"))


def write_labelled_period(rows: DataFrame, header_names: Mapping[int, str], path: str) -> None:
    """Write one period's labelled rows as headed CSV with its raw headers.

    ``header_names`` maps position to raw header text; position 0 is the
    label column and position ``i`` the ``i``-th cell.
    """
    cols = []
    for pos in sorted(header_names):
        src = F.col("label") if pos == 0 else F.element_at("cells", pos)
        cols.append(src.alias(header_names[pos]))
    rows.select(*cols).write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


#: A labelled file holds one of two tables of counts; the number of its count columns tells which.
LABELLED_TABLES = {71: "p1", 73: "p2"}


def mapped_names(names: Sequence[str], table: str) -> list[str]:
    """Bare header keys for the columns of a labelled file.

    Only the label and the total mean the same in both tables of counts, so all
    other keys start with the table's name.  A key repeated within one file
    gets ``_2``, ``_3``.
    """
    out, seen = [], {}
    for position, name in enumerate(names):
        key = "".join(ch for ch in name if not (ch.isspace() or ch in ":;\ufeff"))
        key = key if position < 2 else f"{table}_{key}"
        seen[key.lower()] = seen.get(key.lower(), 0) + 1
        out.append(key if seen[key.lower()] == 1 else f"{key}_{seen[key.lower()]}")
    return out


def read_labelled_period(spark: SparkSession, folder: str, period: int) -> DataFrame:
    """Read one labelled period folder and rename its columns to bare header keys."""
    df = read_period_text(spark, folder)
    renamed = df.toDF(*mapped_names(df.columns, LABELLED_TABLES[len(df.columns) - 1]))
    return renamed.withColumn("period", F.lit(period))
