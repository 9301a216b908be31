"""Recovery of missing counts from the subtotals and parts beside them in the same record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.functions import sql_text
from tallyscope.functions.measures import MEASURES, as_double, decimal_text
from tallyscope.operators.subtotals import SUBTOTAL_OF, SUBTOTALS, with_recoveries
from tallyscope.sources.tables import distinct_records, inputs, read_table
from tallyscope.sources.reports import write_table_once
from tallyscope.sources.workspace import run_dir


def recovered_snapshot(records: DataFrame) -> DataFrame:
    """The records as delivered, copies included, with recovered counts written where the text held none.

    A last column, ``recovered``, lists the counts that were not delivered, with value and source.
    """
    texts = F.map_from_entries(F.transform("recovered", lambda cell: F.struct(cell["measure"], decimal_text(cell["value"]))))
    found = with_recoveries(records).withColumn("_texts", texts)
    filled = [F.coalesce(F.col("_texts")[c], c).alias(c) if c in MEASURES else c for c in records.columns]
    return found.select(*filled, "recovered")


def run_recover_counts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the snapshot with recovered counts to ``out_dir`` and return the recovered cells.

    The snapshot is ``coded_records.parquet``, partitioned by period, so every
    report also runs on ``out_dir``.  The cells are read back from it: one row
    per distinct record and recovered count.
    """
    records = read_table(spark, data_dir, "coded_records")
    fingerprint = inputs(spark, data_dir, "coded_records")
    write_table_once(spark, recovered_snapshot(records), f"{out_dir}/coded_records.parquet", fingerprint, partition_by=["period"])
    keys = ["record_id", "period", "stusab"]
    written = read_table(spark, out_dir, "coded_records").select(*keys, "recovered")
    found = distinct_records(written.where(F.size("recovered") > 0))
    return found.select(*keys, F.inline("recovered")).withColumn("value", as_double("value"))


def recover_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or unreadable counts that other counts of the same record give away."""
    return run_recover_counts(spark, data_dir, run_dir(spark, "recover_missing_counts"))


# --------------------------------------------------------- plain-SQL statements


def _recovery_sql(m: str) -> str:
    """One measure's recovered value as SQL over parsed columns, with where it came from."""
    parts = " + ".join(SUBTOTALS.get(m, ("NULL",)))
    total = SUBTOTAL_OF.get(m)
    rest = " - ".join([total, *[p for p in SUBTOTALS[total] if p != m]]) if total else "NULL"
    return (
        f"SELECT record_id, period, stusab, '{m}' AS measure, CAST(coalesce({parts}, {rest}) AS DOUBLE) AS value, "
        f"CASE WHEN ({parts}) IS NOT NULL THEN 'parts' ELSE 'subtotal' END AS source FROM p WHERE {m} IS NULL"
    )


RECOVER_MISSING_COUNTS_SQL = f"""
WITH p AS (SELECT record_id, period, stusab, {", ".join(f"{sql_text.parse(m)} AS {m}" for m in MEASURES)} FROM {sql_text.CODED})
SELECT * FROM ({" UNION ALL ".join(map(_recovery_sql, MEASURES))}) WHERE value >= 0
"""
