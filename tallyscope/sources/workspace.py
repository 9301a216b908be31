"""Where jobs put the tables and reports they write.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, never a machine-local one.  Every run writes into a
fresh sub-folder of its own, so a job never removes anything it did not make.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when the session names none: a job must not guess a local folder
    on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/tallyscope/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
