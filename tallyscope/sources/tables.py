"""Readers for the snapshot tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Readers select only the columns a job needs and push row filters
into the scan; de-duplication of delivered copies happens after parsing, so
the shuffle it costs carries compact decimals instead of measure text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.functions.measures import PERIODS, parse_measure
from tallyscope.sources.csv_files import header_dictionary, read_periods
from tallyscope.sources.reports import input_fingerprint, path_exists

# Identifier columns of the coded records, in table order.
CODED_IDENTIFIERS: tuple[str, ...] = (
    "record_id",
    "period",
    "file_id",
    "stusab",
    "region",
    "division",
    "chariter",
    "cifsn",
    "logrecno",
)
# Bookkeeping columns that follow the measures.
CODED_TRAILERS: tuple[str, ...] = ("source_file", "loaded_at")
# A column that snapshots with recovered counts add: which counts were not delivered.
RECOVERED = "recovered"
# Rows of 64 bits in the bitmap of listed keys (4 MB in all); a full one only sends more records to be compared.
LISTED_ROWS = 1 << 18
# The columns of coded records that are not text.
CODED_TYPES = {"record_id": "bigint", "period": "int", "loaded_at": "timestamp_ntz"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a table is stored: its CSV form if there is one, else Parquet."""
    as_csv = f"{data_dir.rstrip('/')}/{name}.csv"
    if name in ("coded_records", "label_dictionary") and path_exists(spark, as_csv):
        return as_csv
    return table_path(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, as stored.

    Coded records may also be kept as ``coded_records.csv``, one headed CSV
    folder per period, and the label dictionary as the header of a CSV file
    without rows, ``label_dictionary.csv``; a CSV form wins over Parquet.
    Spark moves the columns that partition a table to its end; coded records
    get their own order back, since measures are also chosen by position.
    """
    path = stored_path(spark, data_dir, name)
    if name == "label_dictionary" and path.endswith(".csv"):
        return header_dictionary(spark, path)
    if name != "coded_records":
        return spark.read.parquet(path)
    if path.endswith(".csv"):
        text = read_periods(spark, path, PERIODS)
        table = text.withColumns({c: F.col(c).cast(t) for c, t in CODED_TYPES.items() if c in text.columns})
    else:
        table = spark.read.parquet(path)
    ends = [c for c in CODED_TRAILERS if c in table.columns]
    first = [c for c in CODED_IDENTIFIERS if c in table.columns]
    return table.select(*first, *[c for c in table.columns if c not in (*first, *ends)], *ends)


def distinct_records(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Keep one row per ``key``; delivered copies are exact, so any row will do.

    Copies agree in every column, so rows are grouped on all of their columns:
    a hash aggregate that combines copies inside each task, then one evenly
    spread shuffle.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column")
    return df.distinct()


def by_keys(records: DataFrame, keys: Iterable[str], listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records whose keys are not in ``listed``, and all those whose keys may be.

    A bitmap of fixed size, broadcast, marks the listed keys, so no record is
    shuffled.  A few records whose keys are not listed may be marked too.
    """
    types = {field.name: field.dataType for field in records.schema}
    hashed = f"xxhash64({', '.join(keys)})"
    row = F.expr(f"pmod({hashed}, {LISTED_ROWS})")
    bit = F.expr(f"shiftleft(1L, cast(pmod({hashed} div {LISTED_ROWS}, 64) AS int))")
    same_types = listed.select(*[F.col(k).try_cast(types[k]).alias(k) for k in keys])
    bitmap = same_types.select(row.alias("_row"), bit.alias("_bit")).groupBy("_row").agg(F.bit_or("_bit").alias("_listed"))
    marked = records.withColumn("_row", row).join(F.broadcast(bitmap), "_row", "left")
    is_listed = F.coalesce(F.col("_listed").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(~is_listed).select(*records.columns), marked.where(is_listed).select(*records.columns)


def by_copies(records: DataFrame, key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """The records whose key is found once, and all those that may have a copy; only keys are shuffled, to count them."""
    return by_keys(records, [key], records.groupBy(key).count().where("count > 1"))


def distinct_cells(records: DataFrame, keys: Iterable[str], measures: Iterable[str]) -> DataFrame:
    """The measures of distinct coded records in long form: ``record_id``, ``keys``, ``position`` in ``measures`` and parsed ``value``.

    Records are distinct in their keys and parsed measures.  Those without a
    copy turn long where they are read, so whole records are neither shuffled
    nor gathered, and one short expression parses every cell.
    """
    keys, measures = ["record_id", *keys], list(measures)
    alone, copied = by_copies(records.select(*keys, F.array(*measures).alias("_cells")))
    cells = alone.select(*keys, F.posexplode("_cells").alias("position", "_text")).select(*keys, "position", parse_measure("_text").alias("value"))
    parsed = copied.select(*keys, F.transform("_cells", parse_measure).alias("_cells")).distinct()
    return cells.unionAll(parsed.select(*keys, F.posexplode("_cells").alias("position", "value")))


def named_by(names: Iterable[str]) -> Column:
    """The name at each cell's ``position``."""
    return F.array(*[F.lit(name) for name in names])[F.col("position")]


def coded_values(
    spark: SparkSession,
    data_dir: str,
    measures: Iterable[str] = ("p0010001",),
    keep: Iterable[str] = ("period", "stusab"),
    where: Column | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Distinct coded records with measures parsed to ``decimal(18,1)``.

    ``keep`` lists identifier columns passed through unchanged, ``measures``
    the text columns to parse.  A measure keeps its name unless ``rename``
    maps it to another.  ``where`` filters rows before de-duplication; it must
    only test columns of the record itself, which copies share, so filtering
    first never changes which records survive.
    """
    rename = dict(rename or {})
    measures = list(measures)
    keep = [c for c in keep if c != "record_id"]
    raw = read_table(spark, data_dir, "coded_records")
    if where is not None:
        raw = raw.where(where)
    columns = ["record_id", *keep, *[parse_measure(m).alias(rename.get(m, m)) for m in measures]]
    return distinct_records(raw.select(*columns))


def inputs(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A digest of the files that hold the named tables, in either form."""
    return input_fingerprint(spark, *[stored_path(spark, data_dir, name) for name in names])


def coded_in_periods(periods: Iterable[int] = PERIODS) -> Column:
    return F.col("period").isin(list(periods))


SNAPSHOT_TABLES: tuple[str, ...] = (
    "coded_records",
    "count_corrections",
    "labelled_rows",
    "labelled_headers",
    "label_dictionary",
    "zone_definitions",
    "areas",
)


def register_views(spark: SparkSession, data_dir: str, tables: Iterable[str] = SNAPSHOT_TABLES) -> list[str]:
    """Name each table as a temporary view so ``spark.sql`` can query it; returns the view names."""
    names = []
    for name in tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        names.append(name)
    return names
