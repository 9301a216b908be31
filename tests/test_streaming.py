"""Streaming jobs: stop, add files, resume; results equal the batch answer with no loss or repeats."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyscope.functions.measures import parse_measure
from tallyscope.streaming import jobs
from tests.compare import assert_same_rows


def _split(spark, src_dir: str, name: str, parts: int, order=None) -> list[str]:
    """Write a table as ``parts`` Parquet files (in ``order`` when given) and return their paths."""
    staging = tempfile.mkdtemp(prefix="tallyscope-stage-")
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    if order is not None:
        df = df.repartitionByRange(parts, order)
    else:
        df = df.repartition(parts, "record_id") if "record_id" in df.columns else df.repartition(parts)
    df.write.parquet(f"{staging}/{name}")
    return sorted(glob.glob(f"{staging}/{name}/part-*.parquet"))


def _feed(files, target_dir: str, name: str) -> None:
    os.makedirs(f"{target_dir}/{name}.parquet", exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, f"{target_dir}/{name}.parquet/{os.path.basename(f)}")


@pytest.fixture()
def stream_dirs():
    return tempfile.mkdtemp(prefix="tallyscope-src-"), tempfile.mkdtemp(prefix="tallyscope-out-")


def test_area_totals_resume(spark, odd_dir, stream_dirs):
    src, out = stream_dirs
    files = _split(spark, odd_dir, "coded_records", 4)
    _feed(files[:2], src, "coded_records")
    jobs.run_stream_area_totals(spark, src, out, max_files_per_trigger=1)
    _feed(files[2:], src, "coded_records")
    got = jobs.run_stream_area_totals(spark, src, out, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{odd_dir}/coded_records.parquet").dropDuplicates(["record_id"])
    expected = raw.where(F.col("stusab").isNotNull()).groupBy("period", "stusab").agg(
        F.count(F.lit(1)).alias("records"), F.sum(parse_measure("p0010001")).cast("double").alias("total")
    )
    assert_same_rows(got.collect(), expected.collect())


def test_ingest_resume_writes_each_record_once(spark, odd_dir, stream_dirs):
    src, out = stream_dirs
    files = _split(spark, odd_dir, "coded_records", 3)
    _feed(files[:1], src, "coded_records")
    jobs.run_stream_ingest(spark, src, out, max_files_per_trigger=1)
    _feed(files[1:], src, "coded_records")
    got = jobs.run_stream_ingest(spark, src, out, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{odd_dir}/coded_records.parquet")
    expected = raw.where(F.col("stusab").isNotNull()).select("record_id").distinct().count()
    assert got.count() == expected
    assert got.select("record_id").distinct().count() == expected
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == raw.where(F.col("stusab").isNull()).select("record_id").distinct().count()


def test_load_monitor(spark, odd_dir, stream_dirs):
    src, out = stream_dirs
    _feed(_split(spark, odd_dir, "coded_records", 2), src, "coded_records")
    got = jobs.run_stream_load_monitor(spark, src, out, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{odd_dir}/coded_records.parquet").dropDuplicates(["record_id"])
    cutoff = F.make_timestamp_ntz(F.col("period") + 1, F.lit(9), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    expected = raw.groupBy("period", F.date_format("loaded_at", "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("loaded_at") >= cutoff).alias("late")
    )
    assert_same_rows(got.collect(), expected.collect())
