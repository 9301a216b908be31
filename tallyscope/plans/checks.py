"""Data-quality checks on coded records: parse audit, subtotal and total consistency, geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType

from tallyscope.functions import sql_text
from tallyscope.functions.measures import as_double, parse_measure
from tallyscope.operators.subtotals import P1_SUBTOTALS
from tallyscope.sources.reports import write_table_once
from tallyscope.sources.tables import coded_values, distinct_records, inputs, read_table
from tallyscope.sources.workspace import run_dir


_WIDE = DecimalType(38, 1)

# Subtotal rules of the first table: each subtotal cell and the cells it adds up.
SUBTOTAL_RULES: tuple[tuple[str, tuple[str, ...]], ...] = tuple(P1_SUBTOTALS.items())


def measure_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records whose first measure is null or not plain ASCII digits, with its parsed value."""
    raw = read_table(spark, data_dir, "coded_records").where(
        F.col("p0010001").isNull() | ~F.col("p0010001").rlike(r"\A[0-9]+\z")
    )
    rows = distinct_records(raw.select("record_id", "period", "stusab", F.col("p0010001").alias("raw")))
    return rows.withColumn("parsed", as_double(parse_measure("raw")))


def _rule_checks(rows: DataFrame, rules) -> DataFrame:
    """Explode one struct per rule and keep failures whose values are all non-null."""
    structs = []
    for name, left, right, parts in rules:
        all_present = F.lit(True)
        for c in parts:
            all_present = all_present & F.col(c).isNotNull()
        structs.append(
            F.struct(
                F.lit(name).alias("rule"),
                left.cast(_WIDE).alias("left"),
                right.cast(_WIDE).alias("right"),
                all_present.alias("ok"),
            )
        )
    checked = rows.select("record_id", F.explode(F.array(*structs)).alias("c")).select("record_id", "c.*")
    return checked.where(F.col("ok") & (F.col("left") != F.col("right"))).drop("ok")


def subtotal_failures(rows: DataFrame) -> DataFrame:
    """Records (with parsed first-table cells) whose subtotals differ from the sum of their parts."""
    rules = []
    for total, parts in SUBTOTAL_RULES:
        parts_sum = F.lit(0)
        for p in parts:
            parts_sum = parts_sum + F.col(p)
        rules.append((total, F.col(total), parts_sum, (total, *parts)))
    out = _rule_checks(rows, rules)
    return out.select(
        "record_id",
        F.col("rule").alias("subtotal"),
        as_double("left").alias("stated"),
        as_double("right").alias("parts_sum"),
    )


def _subtotal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = sorted({c for total, parts in SUBTOTAL_RULES for c in (total, *parts)})
    return coded_values(spark, data_dir, cells, keep=[])


def run_subtotal_check(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Find records whose subtotals differ from their parts and write them to a quarantine table."""
    failures = subtotal_failures(_subtotal_rows(spark, data_dir))
    write_table_once(spark, failures, f"{out_dir}/quarantine", inputs(spark, data_dir, "coded_records"))
    return spark.read.parquet(f"{out_dir}/quarantine")


def subtotal_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtotal check job, writing its quarantine into a fresh folder of the shared workspace."""
    return run_subtotal_check(spark, data_dir, run_dir(spark, "subtotal_consistency_check"))


def origin_total_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose second-table total disagrees with the first table's total or with its origin split."""
    rows = coded_values(spark, data_dir, ["p0010001", "p0020001", "p0020002", "p0020003"], keep=[])
    rules = [
        ("p2_total", F.col("p0020001"), F.col("p0010001"), ("p0020001", "p0010001")),
        (
            "origin_split",
            F.col("p0020001"),
            F.col("p0020002") + F.col("p0020003"),
            ("p0020001", "p0020002", "p0020003"),
        ),
    ]
    out = _rule_checks(rows, rules)
    return out.select("record_id", F.col("rule").alias("check"), as_double("left").alias("left"), as_double("right").alias("right"))


def geography_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records whose area is unknown or whose region or division differs from the area table.

    The area table is a fixed dimension of one row per area; Spark's planner
    broadcasts it when its size allows.
    """
    records = distinct_records(
        read_table(spark, data_dir, "coded_records")
        .where(F.col("stusab").isNotNull())
        .select("record_id", "stusab", "region", "division")
    )
    areas = read_table(spark, data_dir, "areas").select(
        "stusab", F.col("region").alias("expected_region"), F.col("division").alias("expected_division")
    )
    joined = records.join(areas, "stusab", "left")
    differs = (
        F.col("expected_region").isNull()
        | ~F.col("region").eqNullSafe(F.col("expected_region"))
        | ~F.col("division").eqNullSafe(F.col("expected_division"))
    )
    return joined.where(differs).select(
        "record_id", "stusab", "region", "division", "expected_region", "expected_division"
    )


# --------------------------------------------------------- plain-SQL statements

MEASURE_PARSE_AUDIT_SQL = f"""
SELECT record_id, period, stusab, p0010001 AS raw, CAST({sql_text.parse('p0010001')} AS DOUBLE) AS parsed
FROM {sql_text.CODED}
WHERE p0010001 IS NULL OR NOT regexp_full_match(p0010001, '[0-9]+')
"""

GEOGRAPHY_CONSISTENCY_CHECK_SQL = """
SELECT r.record_id, r.stusab, r.region, r.division, a.region AS expected_region, a.division AS expected_division
FROM (SELECT DISTINCT record_id, stusab, region, division FROM coded_records WHERE stusab IS NOT NULL) r
LEFT JOIN areas a ON a.stusab = r.stusab
WHERE a.stusab IS NULL OR r.region IS DISTINCT FROM a.region OR r.division IS DISTINCT FROM a.division
"""


def _rule_sql(name: str, left: str, right: str, cells) -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in cells)
    return (
        f"SELECT record_id, '{name}' AS rule, CAST({left} AS DOUBLE) AS l, CAST({right} AS DOUBLE) AS r "
        f"FROM parsed WHERE {present} AND ({left}) <> ({right})"
    )


def _parsed_cte(cells) -> str:
    cols = ", ".join(f"{sql_text.parse(c)} AS {c}" for c in cells)
    return f"WITH parsed AS (SELECT record_id, {cols} FROM {sql_text.CODED})"


_SUB_CELLS = sorted({c for total, parts in SUBTOTAL_RULES for c in (total, *parts)})

SUBTOTAL_CONSISTENCY_CHECK_SQL = (
    _parsed_cte(_SUB_CELLS)
    + " SELECT record_id, rule AS subtotal, l AS stated, r AS parts_sum FROM ("
    + " UNION ALL ".join(_rule_sql(t, t, " + ".join(parts), (t, *parts)) for t, parts in SUBTOTAL_RULES)
    + ")"
)

ORIGIN_TOTAL_CONSISTENCY_CHECK_SQL = (
    _parsed_cte(["p0010001", "p0020001", "p0020002", "p0020003"])
    + ' SELECT record_id, rule AS "check", l AS "left", r AS "right" FROM ('
    + _rule_sql("p2_total", "p0020001", "p0010001", ("p0020001", "p0010001"))
    + " UNION ALL "
    + _rule_sql("origin_split", "p0020001", "p0020002 + p0020003", ("p0020001", "p0020002", "p0020003"))
    + ")"
)
