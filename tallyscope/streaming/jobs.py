"""Structured Streaming jobs over the snapshot tables.

Every job keeps its progress and state in a checkpoint folder, so a stopped
job resumes where it left off.  Delivered copies share a ``record_id`` and
may arrive in different micro-batches; they are dropped with keyed streaming
state.  No watermark is used: rows can load years late and must still count,
so state is kept for every key (use the RocksDB state store at scale).

State partitions are sized for the state (by default the cluster's
parallelism) when a query first starts, rather than taken from the batch
shuffle setting; the count is then kept in the checkpoint.

Each ``run_*`` function processes everything available (``availableNow``),
waits for it, and returns the resulting table; call it again with the same
folders to pick up new files.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyscope.functions.measures import as_double, parse_measure
from tallyscope.streaming.sources import table_stream
from tallyscope.streaming.versioned import append_batch, read_current, read_latest_rows, upsert_version
from tallyscope.sources.workspace import run_dir

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_if_unset(spark: SparkSession) -> None:
    """Prefer the RocksDB state store (state on local disk, not the heap) unless one is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, _ROCKSDB)


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions, then restore the session setting.

    The count is fixed at a query's first start and kept in its checkpoint,
    so it is sized for the state (default: the cluster's parallelism), not
    taken from the batch shuffle default.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n or max(1, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ typed ingest

def run_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream coded records into a typed table (appended, partitioned by period).

    Copies are written once even across batches; rows with a null area go to
    a quarantine table instead.  Both sinks are Spark's exactly-once file
    sinks with their own checkpoints, so a restart neither loses nor repeats
    rows.
    """
    _use_rocksdb_if_unset(spark)
    src = table_stream(spark, data_dir, "coded_records", max_files_per_trigger)
    typed = (
        src.where(F.col("stusab").isNotNull())
        .dropDuplicates(["record_id"])
        .select("record_id", "period", "stusab", "logrecno", "loaded_at", as_double(parse_measure("p0010001")).alias("p0010001"))
    )
    quarantine = (
        src.where(F.col("stusab").isNull())
        .dropDuplicates(["record_id"])
        .select("record_id", "period", "logrecno", "loaded_at", "p0010001", F.lit("null stusab").alias("reason"))
    )
    with _state_partitions(spark, state_partitions):
        q1 = (
            typed.writeStream.format("parquet")
            .partitionBy("period")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/typed")
            .trigger(availableNow=True)
            .start(f"{out_dir}/typed")
        )
        q2 = (
            quarantine.writeStream.format("parquet")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
            .trigger(availableNow=True)
            .start(f"{out_dir}/quarantine")
        )
    _await(q1)
    _await(q2)
    stored = spark.read.parquet(f"{out_dir}/typed")
    return stored.select(
        "record_id", F.col("period").cast("int").alias("period"), "stusab", "logrecno", "loaded_at", "p0010001"
    )


def stream_ingest_coded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming ingest, writing into a fresh folder of the shared workspace."""
    return run_stream_ingest(spark, data_dir, run_dir(spark, "stream_ingest_coded_records"))


# ------------------------------------------------- running area totals

AREA_TOTALS_SCHEMA = StructType(
    [
        StructField("period", IntegerType()),
        StructField("stusab", StringType()),
        StructField("records", LongType()),
        StructField("total", DoubleType()),
    ]
)


def run_stream_area_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running record counts and first-measure totals per period and area.

    The aggregate lives in streaming state; each batch's changed groups are
    upserted into a versioned current-values table.
    """
    _use_rocksdb_if_unset(spark)
    src = table_stream(spark, data_dir, "coded_records", max_files_per_trigger)
    agg = (
        src.dropDuplicates(["record_id"])
        .where(F.col("stusab").isNotNull())
        .groupBy("period", "stusab")
        .agg(F.count(F.lit(1)).alias("records"), as_double(F.sum(parse_measure("p0010001"))).alias("total"))
    )
    table = f"{out_dir}/current"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("period", "stusab", "records", "total").persist()
        upsert_version(spark, table, batch_id, updates, ["period", "stusab"])
        updates.unpersist()

    with _state_partitions(spark, state_partitions):
        q = (
            agg.writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/area_totals")
            .trigger(availableNow=True)
            .start()
        )
    _await(q)
    return read_current(spark, table, AREA_TOTALS_SCHEMA)


def stream_area_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running area totals, writing into a fresh folder of the shared workspace."""
    return run_stream_area_totals(spark, data_dir, run_dir(spark, "stream_area_period_totals"))


# -------------------------------------------------------- load monitor

LOAD_MONITOR_SCHEMA = StructType(
    [
        StructField("period", IntegerType()),
        StructField("load_month", StringType()),
        StructField("records", LongType()),
        StructField("late", LongType()),
    ]
)


def run_stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    cutoff_month: int = 9,
    cutoff_day: int = 1,
) -> DataFrame:
    """Distinct records per period and load month, and how many loaded after the release cutoff.

    The cutoff is 00:00 of ``cutoff_month``/``cutoff_day`` in the year after
    the period.
    """
    _use_rocksdb_if_unset(spark)
    src = table_stream(spark, data_dir, "coded_records", max_files_per_trigger)
    cutoff = F.make_timestamp_ntz(F.col("period") + 1, F.lit(cutoff_month), F.lit(cutoff_day), F.lit(0), F.lit(0), F.lit(0))
    agg = (
        src.dropDuplicates(["record_id"])
        .groupBy("period", F.date_format("loaded_at", "yyyy-MM").alias("load_month"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("loaded_at") >= cutoff).alias("late"))
    )
    table = f"{out_dir}/current"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("period", "load_month", "records", "late").persist()
        upsert_version(spark, table, batch_id, updates, ["period", "load_month"])
        updates.unpersist()

    with _state_partitions(spark, state_partitions):
        q = (
            agg.writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/load_monitor")
            .trigger(availableNow=True)
            .start()
        )
    _await(q)
    return read_current(spark, table, LOAD_MONITOR_SCHEMA)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load monitor, writing into a fresh folder of the shared workspace."""
    return run_stream_load_monitor(spark, data_dir, run_dir(spark, "stream_load_monitor"))


# ------------------------------------------------ corrections upsert

CURRENT_VALUES_SCHEMA = StructType(
    [
        StructField("period", IntegerType()),
        StructField("stusab", StringType()),
        StructField("logrecno", StringType()),
        StructField("measure", StringType()),
        StructField("value", DoubleType()),
        StructField("correction_id", LongType()),
    ]
)


def run_stream_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Keep the current winning value of every corrected cell in an upserted table.

    The winner per cell (latest ``issued_at``, ties to the larger
    ``correction_id``) is a ``max_by`` held in streaming state, so an older
    correction arriving later never replaces a newer one, and repeated
    deliveries change nothing.  The table grows with the data, so each batch
    appends only the cells it changed and readers take every cell's newest
    batch (merge on read) instead of rewriting the table per batch.
    """
    _use_rocksdb_if_unset(spark)
    src = table_stream(spark, data_dir, "count_corrections", max_files_per_trigger)
    valid = src.select(
        "period", "stusab", "logrecno", F.lower("measure").alias("measure"), "correction_id", "issued_at",
        parse_measure("value").alias("parsed"),
    ).where(F.col("parsed").isNotNull())
    winners = valid.groupBy("period", "stusab", "logrecno", "measure").agg(
        F.max_by(F.struct("parsed", "correction_id"), F.struct("issued_at", "correction_id")).alias("w")
    )
    table = f"{out_dir}/current"
    keys = ["period", "stusab", "logrecno", "measure"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            *keys, as_double("w.parsed").alias("value"), F.col("w.correction_id").alias("correction_id")
        )
        append_batch(spark, table, batch_id, updates)

    with _state_partitions(spark, state_partitions):
        q = (
            winners.writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/corrections")
            .trigger(availableNow=True)
            .start()
        )
    _await(q)
    current = read_latest_rows(spark, table, keys, CURRENT_VALUES_SCHEMA)
    return current.select(*CURRENT_VALUES_SCHEMA.fieldNames())


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrections upsert, writing into a fresh folder of the shared workspace."""
    return run_stream_corrections(spark, data_dir, run_dir(spark, "stream_corrections_upsert"))

