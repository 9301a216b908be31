"""Report and table writers.

Writers never delete.  A report folder holds numbered versions of the report:
writing adds one, and readers take the newest that is complete, so a second run
replaces what readers see while a broken run changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files that one task keeps open while it writes a partitioned table; snapshots have one partition per period.
OPEN_FILES = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of the files under each path, used to recognise a rerun on the same input.

    It covers each file's path, length and modification time, so new content
    under an old name counts as other input.  The files, of whatever format, are
    listed and summed up by Spark without being read.
    """
    about = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    found = []
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        found.append(tuple(files.agg(F.count("*"), F.sum(about)).first()))
    return hashlib.sha256(repr(found).encode()).hexdigest()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the versions in a report folder, finished or not, in ascending order."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(name[1:]) for name in names if name[:1] == "v" and name[1:].isdecimal())


def next_version(spark: SparkSession, folder: str) -> str:
    """Path of a new version inside a report folder.

    Spark marks it complete (``_SUCCESS``) when the write to it ends.  Two jobs
    that write one report at the same time may choose the same number, and one
    of them then fails.
    """
    return f"{folder.rstrip('/')}/v{max(_versions(spark, folder), default=0) + 1:06d}"


def latest_version(spark: SparkSession, folder: str) -> str:
    """Path of the newest complete version inside a report folder."""
    for number in reversed(_versions(spark, folder)):
        path = f"{folder.rstrip('/')}/v{number:06d}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    raise FileNotFoundError(f"{folder} holds no complete report")


def write_csv_report(df: DataFrame, folder: str) -> str:
    """One headed CSV part file as the newest version of the report; for small, already aggregated reports."""
    path = next_version(df.sparkSession, folder)
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_csv_report(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of a report, every column as text."""
    return spark.read.option("header", True).csv(latest_version(spark, folder))


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """While this lasts, partitioned writes keep a file open per partition instead of sorting all rows by partition first.

    A task that meets more than ``OPEN_FILES`` partitions sorts the rest of its rows.
    """
    before = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, before)


def write_table_once(
    spark: SparkSession, df: DataFrame, path: str, fingerprint: str, partition_by: list[str] | None = None
) -> bool:
    """Write a Parquet table unless the same input already produced it at ``path``.

    A marker file beside the data records the input fingerprint.  Rerunning on
    the same input leaves the table untouched and returns False; a different
    input at an occupied path is an error, since nothing is ever overwritten.
    If an earlier run died after Spark committed the table (``_SUCCESS``
    present) but before the marker was written, only the marker is added; an
    uncommitted folder is reported, never deleted.
    """
    root = path.rstrip("/")
    marker = f"{root}/_INPUT_FINGERPRINT"
    seen = _read_text(spark, marker)
    if seen is not None:
        if seen.strip() != fingerprint:
            raise ValueError(f"{path} holds a table built from other input; choose a new folder")
        return False
    if path_exists(spark, f"{root}/_SUCCESS"):
        _write_text(spark, marker, fingerprint)
        return False
    if path_exists(spark, root):
        raise ValueError(f"{path} holds an unfinished write; choose a new folder")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_partitions(spark):
        writer.parquet(path)
    _write_text(spark, marker, fingerprint)
    return True
