"""Small tables with answers worked out by hand."""

from decimal import Decimal
from math import isclose

from pyspark.sql import functions as F

from tallyscope.functions.measures import MEASURES, growth, projection
from tallyscope.sources.reports import input_fingerprint
from tallyscope.sources.tables import CODED_IDENTIFIERS, CODED_TRAILERS


def write_records(spark, folder, rows, **options):
    """Coded records with the given period, area, unit and first measure; the other measures are 1."""
    frame = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "record_id bigint, period int, stusab string, logrecno string, p0010001 string")
    filled = {c: F.lit("1") for c in MEASURES[1:]} | {c: F.lit("South") for c in ("region", "division")} | {c: F.lit("x") for c in ("file_id", "chariter", "cifsn", "source_file")}
    frame = frame.withColumns(filled | {"loaded_at": F.lit("2021-01-01").cast("timestamp_ntz")})
    frame.select(*CODED_IDENTIFIERS, *MEASURES, *CODED_TRAILERS).write.mode("errorifexists").options(**options).parquet(f"{folder}/coded_records.parquet")


def test_extreme_projections_stay_exact(spark):
    row = spark.createDataFrame([(Decimal("0.1"), Decimal("99999999999"))], "a decimal(18,1), b decimal(18,1)")
    found = row.select(projection("a", "b").alias("p"), growth("b", "a").alias("g"), growth("a", "b").alias("h")).first()
    assert isclose(found.p, 99999999998000000000010, rel_tol=1e-14)
    assert (found.g, found.h) == (-100.0, 99999999998900.0)


def test_new_content_under_an_old_name_is_other_input(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).coalesce(1).write.parquet(path)
    before = input_fingerprint(spark, path)
    assert before == input_fingerprint(spark, path)
    spark.range(5000).coalesce(1).write.mode("overwrite").parquet(path)
    assert before != input_fingerprint(spark, path)
