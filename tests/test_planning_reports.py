"""Recovered counts, seats, districts, histories, diversity and recoded files, on rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tallyscope.functions.measures import MEASURES
from tallyscope.operators.running import running_sum
from tallyscope.operators.subtotals import SUBTOTALS, with_recoveries
from tallyscope.plans import history, recovery, representation
from tallyscope.plans.report_pack import report_pack
from tallyscope.sources.csv_files import period_folder, write_by_period
from tallyscope.sources.reports import latest_version, read_csv_report, write_csv_report
from tallyscope.sources.tables import CODED_IDENTIFIERS, CODED_TRAILERS, read_table


def write_records(spark, folder, rows, measures=("p0010001",), **others):
    """Coded records of the given period, area, unit and measures; other counts are null, ids count up from 0."""
    names = "record_id bigint, period int, stusab string, logrecno string, " + ", ".join(f"{m} string" for m in measures)
    frame = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], names)
    defaults = {"region": "South", "division": "Coast", "file_id": "f", "chariter": "000", "cifsn": "01", "source_file": "s", "loaded_at": "2021-03-05"} | others
    frame = frame.withColumns({c: F.expr(v) if c in others else F.lit(v) for c, v in defaults.items()})
    frame = frame.withColumns({m: F.lit(None).cast("string") for m in MEASURES if m not in measures})
    frame = frame.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    frame.select(*CODED_IDENTIFIERS, *MEASURES, *CODED_TRAILERS).write.parquet(f"{folder}/coded_records.parquet")


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def recovered(spark, **delivered):
    """What a record gives away whose counts are 0 unless stated."""
    values = dict.fromkeys(MEASURES, "0") | delivered
    frame = spark.createDataFrame([tuple(values.values())], ", ".join(f"{m} string" for m in values))
    return {c.measure: (float(c.value), c.source) for c in with_recoveries(frame).first().recovered or []}


def test_every_count_but_two_totals_is_a_part_once():
    parts = [p for cells in SUBTOTALS.values() for p in cells]
    assert sorted(parts) == sorted(set(MEASURES) - {"p0010001", "p0020001"})


def test_counts_are_recovered_upwards_then_downwards(spark):
    assert recovered(spark) == {}
    assert recovered(spark, p0010001=None, p0010002="7", p0010009="5.5") == {"p0010001": (12.5, "parts")}
    assert recovered(spark, p0010001="9", p0010009="4", p0010010="4", p0010011="4", p0010002=" ", p0010003="5")["p0010002"] == (5, "parts")
    assert recovered(spark, p0010002="9", p0010003="n/a", p0010004="2") == {"p0010003": (7, "subtotal")}
    # Two gaps beside each other, a negative difference, and a count that only a recovered one would give.
    assert recovered(spark, p0010002="9", p0010003=None, p0010004=None) == {}
    assert recovered(spark, p0010003=None, p0010004="2") == {}
    assert recovered(spark, p0020001=None, p0020003=None, p0020004="3", p0020011=None)["p0020011"] == (0, "parts")
    assert "p0020001" not in recovered(spark, p0020001=None, p0020003=None, p0020004="3")


def test_recovered_snapshot_keeps_what_was_delivered(spark, tmp_path):
    write_records(spark, tmp_path, [(2020, "AA", "1", "", "7", "5"), (2020, "AA", "2", " 8 ", None, "5")], ("p0010001", "p0010002", "p0010009"))
    found = recovery.run_recover_counts(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows_of(found) == [(0, 2020, "AA", "p0010001", 12.0, "parts"), (1, 2020, "AA", "p0010002", 3.0, "subtotal")]
    filled = read_table(spark, str(tmp_path / "out"), "coded_records").orderBy("record_id").collect()
    assert [(r.p0010001, r.p0010002, r.p0010009, r.p0010003) for r in filled] == [("12.0", "7", "5", None), (" 8 ", "3.0", "5", None)]


def test_seats_go_to_the_largest_quotients(spark, tmp_path):
    write_records(spark, tmp_path, [(2010, "AA", "1", "60"), (2010, "BB", "1", "60"), (2010, "CC", "1", "0"), (2020, "AA", "1", "10"), (2020, "BB", "1", "70"), (2020, "CC", "1", "10")])
    found = rows_of(representation.seat_apportionment(spark, str(tmp_path), seats=5))
    assert found == [(2010, "AA", 60.0, 3, None), (2010, "BB", 60.0, 2, None), (2020, "AA", 10.0, 1, -2), (2020, "BB", 70.0, 3, 1), (2020, "CC", 10.0, 1, None)]
    with pytest.raises(Exception, match="do not give every area one"):
        representation.seat_apportionment(spark, str(tmp_path), seats=2).collect()


def test_districts_cut_the_people_into_equal_parts(spark, tmp_path):
    rows = [(2020, "AA", k, v) for k, v in (("1", "10"), ("2", "30"), ("3", "-5"), ("4", "20"), ("5", "0"))] + [(2020, "BB", "1", None), (2010, "AA", "0", "99")]
    write_records(spark, tmp_path, rows)
    found = rows_of(representation.district_plan(spark, str(tmp_path), districts=3))
    assert found == [("AA", "1", 10.0, 1), ("AA", "2", 30.0, 1), ("AA", "3", 0.0, 3), ("AA", "4", 20.0, 3), ("AA", "5", 0.0, 3), ("BB", "1", 0.0, 1)]


def test_a_large_group_is_summed_in_several_ranges(spark):
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1, 2001).selectExpr("if(id % 10 = 0, 'b', 'a') AS g", "id", "id AS v")
        found = running_sum(rows, ["g"], ["id"], "v").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    for group, members in (("a", [k for k in range(1, 2001) if k % 10]), ("b", [*range(10, 2001, 10)])):
        mine = sorted((r.id, r.ahead, r.total) for r in found if r.g == group)
        assert mine == [(k, sum(members[:n]), sum(members)) for n, k in enumerate(members)]


def test_history_follows_late_records_and_corrections(spark, tmp_path):
    loads = "CASE record_id WHEN 2 THEN '2021-06-30 23:59:59' WHEN 3 THEN '2021-08-01' ELSE '2021-03-05' END"
    write_records(spark, tmp_path, [(2020, "AA", "1", "10"), (2020, "AA", "2", None), (2020, "AA", "3", "5"), (2010, "AA", "1", None)], loaded_at=loads)
    fixes = [
        (1, 2020, "AA", "1", "P0010001", "40", "2021-04-01"),
        (2, 2020, "AA", "1", "p0010001", "41", "2021-04-01"),
        (3, 2020, "AA", "1", "p0010001", "n/a", "2022-01-01"),
        (4, 2020, "AA", "3", "p0010001", "7", "2021-05-01"),
        (5, 2020, "AA", "2", "p0010001", "1", "2021-09-30"),
        (6, 2020, "ZZ", "9", "p0010001", "1", "2021-12-01"),
        (7, 2020, "AA", "1", "p0010002", "1", "2023-12-01"),
    ]
    names = "correction_id bigint, period int, stusab string, logrecno string, measure string, value string, issued_at string"
    spark.createDataFrame(fixes, names).withColumn("issued_at", F.col("issued_at").cast("timestamp_ntz")).write.parquet(str(tmp_path / "count_corrections.parquet"))
    assert rows_of(history.published_totals_history(spark, str(tmp_path))) == [
        (2010, "2021-08", 1, 0, None, None),
        (2020, "2021-03", 2, 0, 10.0, None),
        (2020, "2021-04", 2, 1, 41.0, 31.0),
        (2020, "2021-05", 2, 1, 41.0, 0.0),
        (2020, "2021-06", 3, 2, 48.0, 7.0),
        (2020, "2021-09", 3, 3, 49.0, 1.0),
        (2020, "2021-12", 3, 3, 49.0, 0.0),
    ]


def test_report_pack_takes_any_periods_and_measure(spark, tmp_path):
    write_records(spark, tmp_path, [(2000, "AA", "1", "10", "1"), (2020, "AA", "1", "20", "3"), (2020, "BB", "1", "5", None), (2010, "AA", "1", "7", "7")], ("p0010001", "p0010003"))
    write_by_period(read_table(spark, str(tmp_path), "coded_records"), str(tmp_path / "csv"))
    (tmp_path / "labels.csv").write_text(",".join(["Total", "One", "Alder", *["Total"] * 141]) + "\n")
    rules = spark.createDataFrame([(1, "Sea", 1, "division", "Coast"), (2, "Sea", 1, "region", "South"), (3, "None", 2, "region", "East")], "rule_id int, zone string, zone_order int, level string, value string")
    snapshots = {p: period_folder(str(tmp_path / "csv"), p) for p in (2000, 2020)}
    pack = report_pack(spark, snapshots, str(tmp_path / "labels.csv"), rules, str(tmp_path / "report"), [2020, 2000], "p0010003")
    expected = [("area", "AA", 2000, "Alder", 1.0, -66.7), ("area", "AA", 2020, "Alder", 3.0, None), ("total", "all", 2000, "Alder", 1.0, -66.7), ("total", "all", 2020, "Alder", 3.0, None),
                ("zone", "None", 2000, "Alder", None, None), ("zone", "None", 2020, "Alder", None, None), ("zone", "Sea", 2000, "Alder", 1.0, -66.7), ("zone", "Sea", 2020, "Alder", 3.0, None)]
    assert rows_of(pack) == expected
    (tmp_path / "short.csv").write_text("Total,One\n")
    with pytest.raises(ValueError, match="2 labels for 144 measures"):
        report_pack(spark, snapshots, str(tmp_path / "short.csv"), rules, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_readers_see_only_the_newest_complete_report(spark, tmp_path):
    folder = str(tmp_path / "report")
    for k in (1, 2):
        write_csv_report(spark.range(k, k + 1), folder)
        assert [r.id for r in read_csv_report(spark, folder).collect()] == [str(k)]
    (tmp_path / "report/v000003").mkdir()
    assert latest_version(spark, folder).endswith("v000002")
    write_csv_report(spark.range(9, 10), folder)
    assert [r.id for r in read_csv_report(spark, folder).collect()] == ["9"]
