"""Tables kept current by streaming micro-batches, written once per batch.

Each batch writes into its own folder ``v=<batch>.<attempt>``; a folder counts
once its ``_SUCCESS`` marker exists.  A batch replayed after a restart finds
its folder already complete and writes nothing, so replays never duplicate
rows, and nothing is deleted.  Small tables are rewritten whole per batch
(copy on write: readers take the newest folder); tables that grow with the
data store only each batch's changed rows (merge on read: readers take every
key's newest batch).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _complete_versions(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v=")):
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            out.append((int(name[2:].split(".")[0]), status.getPath().toString()))
    return sorted(out)


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest complete version, or None before the first batch."""
    versions = _complete_versions(spark, base)
    return versions[-1][1] if versions else None


def write_version(spark: SparkSession, base: str, batch_id: int, df: DataFrame) -> bool:
    """Write ``df`` as the version of ``batch_id`` unless that batch already completed one."""
    if any(b == batch_id for b, _ in _complete_versions(spark, base)):
        return False
    df.write.mode("errorifexists").parquet(f"{base}/v={batch_id:012d}.{uuid.uuid4().hex[:8]}")
    return True


def upsert_version(
    spark: SparkSession, base: str, batch_id: int, updates: DataFrame, keys: Sequence[str]
) -> bool:
    """New version = previous version with ``updates`` replacing rows of the same ``keys``."""
    prev_path = latest_version(spark, base)
    if prev_path is None:
        merged = updates
    else:
        prev = spark.read.parquet(prev_path)
        merged = prev.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)
    return write_version(spark, base, batch_id, merged)


def read_current(spark: SparkSession, base: str, schema) -> DataFrame:
    """The newest complete version (an empty frame of ``schema`` before any batch)."""
    path = latest_version(spark, base)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def append_batch(spark: SparkSession, base: str, batch_id: int, updates: DataFrame) -> bool:
    """Store one batch's changed rows as their own complete-once folder (merge on read).

    Writing costs only the batch, however large the table grows; a replayed
    batch finds its folder complete and writes nothing.
    """
    return write_version(spark, base, batch_id, updates.withColumn("_batch", F.lit(batch_id).cast("long")))


def read_latest_rows(spark: SparkSession, base: str, keys: Sequence[str], schema) -> DataFrame:
    """Current rows of an append-per-batch table: per key, the row of the newest batch.

    One grouped ``max_by`` over all complete batch folders, combined map-side,
    so no key lands whole in one task.  Rewriting the result as a single
    version (``write_version``) compacts the history when it grows long.
    """
    newest: dict[int, str] = {}
    for batch, path in _complete_versions(spark, base):
        newest.setdefault(batch, path)
    if not newest:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*newest.values())
    values = [c for c in rows.columns if c not in (*keys, "_batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
