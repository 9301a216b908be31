"""Long cells of distinct records."""

from pyspark.sql import functions as F
from tallyscope.sources.tables import distinct_cells, parse_measure


def test_cells_equal_those_of_distinct_records(spark):
    # Made-up records: exact copies, one key with two contents, null keys, and text that parses to equal values.
    rows = [(k, "AA", str(k), "7") for k in range(50)] + [(3, "AA", "3", "7"), (4, "BB", "4", "x"), (5, "AA", "5.0", " 7 ")]
    rows += [(None, "AA", "1", None), (None, "AA", "1", None), (None, None, "2", "")]
    records = spark.createDataFrame(rows, "record_id long, stusab string, a string, b string").repartition(3)
    got = distinct_cells(records, ["stusab"], ["a", "b"])
    plain = records.select("record_id", "stusab", parse_measure("a").alias("a"), parse_measure("b").alias("b")).distinct()
    cells = plain.select("record_id", "stusab", F.posexplode(F.array("a", "b")).alias("position", "value"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, cells.collect()))
