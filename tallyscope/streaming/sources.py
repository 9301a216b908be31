"""Streaming readers over the snapshot tables.

A table is either one Parquet file ``<name>.parquet`` inside a data folder or
a folder of that name holding part files; both are read as a file stream.
New files that land in the folder are picked up by later micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyscope.sources.tables import table_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of one table; the schema is taken from the stored files' footers."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
