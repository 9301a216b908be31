"""Jobs with side effects: reports written, reruns that change nothing, round trips and guards."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from tallyscope.plans import areas, checks, exchange, labelled
from tallyscope.sources.tables import read_table


def _fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tallyscope-job-"), "out")


def test_growth_report_writes_three_tables(spark, sf001):
    out = _fresh()
    report = areas.run_growth_report(spark, sf001, out).collect()
    ranking = spark.read.parquet(f"{out}/ranking").orderBy("position").collect()
    decliners = spark.read.parquet(f"{out}/decliners").orderBy("position").collect()
    totals = spark.read.parquet(f"{out}/totals").collect()
    assert len(ranking) == len(report) and len(totals) == 1
    g = [r.growth_2000_2020 for r in ranking]
    assert g == sorted(g, key=lambda x: (x is None, -(x or 0)))
    assert all(r.growth_2000_2020 < 0 for r in decliners)
    assert [r.growth_2000_2020 for r in decliners] == sorted(r.growth_2000_2020 for r in decliners)


def test_dictionary_labels_make_duplicates_unique(spark):
    d = spark.createDataFrame([(0, "Total"), (1, "A"), (2, "total"), (3, "TOTAL"), (4, "a")], "position int, label string")
    from tallyscope.operators.labels import unique_labels

    got = [r.unique_label for r in unique_labels(d).orderBy("position").collect()]
    assert got == ["Total", "A", "total_2", "TOTAL_3", "a_2"]


def test_header_keys(spark):
    from tallyscope.operators.labels import match_headers

    headers = spark.createDataFrame(
        [
            (2000, 3, "\u00a0\u00a0\u00a0\u00a0Alder alone"),
            (2010, 3, "Alderalone"),
            (2010, 9, "Two or More Categories:"),
            (2000, 0, "\ufeffLabel"),
        ],
        "period int, position int, header string",
    )
    dictionary = spark.createDataFrame([(0, "Total"), (2, "Alderalone"), (75, "Alderalone")], "position int, label string")
    got = {(r.period, r.position): (r.key, r.first_position) for r in match_headers(headers, dictionary).collect()}
    assert got[(2000, 3)] == ("Alderalone", 2)
    assert got[(2010, 3)] == ("Alderalone", 2)
    assert got[(2010, 9)] == ("TwoorMoreCategories", None)
    assert got[(2000, 0)] == ("Label", None)


def test_subtotal_check_writes_quarantine(spark, sf001):
    out = _fresh()
    got = checks.run_subtotal_check(spark, sf001, out)
    assert got.count() == spark.read.parquet(f"{out}/quarantine").count() > 0


def test_csv_snapshot_roundtrip_keeps_text(spark, duck_odd, odd_dir):
    got = exchange.run_csv_snapshot_roundtrip(spark, odd_dir, _fresh()).collect()
    expected = duck_odd.sql(
        "SELECT CAST(record_id AS VARCHAR), CAST(period AS VARCHAR), nullif(stusab, ''), nullif(p0010001, '') "
        "FROM coded_records"
    ).fetchall()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_labelled_csv_roundtrip(spark, odd_dir):
    back = exchange.run_labelled_csv_roundtrip(spark, odd_dir, _fresh())
    rows = spark.read.parquet(f"{odd_dir}/labelled_rows.parquet").dropDuplicates(["row_id"])
    assert back.count() == rows.count()
    assert {"Label", "total", "period"} <= set(back.columns)
    # Empty cells are written like missing values and come back null.
    want = sorted(((r.period, r.label, r.cells[0] or None) for r in rows.collect()), key=str)
    have = sorted(((r.period, r.Label, r.total) for r in back.select("period", "Label", "total").collect()), key=str)
    assert have == want
    # 2000 and 2010 carry one table of counts and 2020 the other; their columns never mix.
    for table, periods in (("p1_", "period = 2020"), ("p2_", "period <> 2020")):
        columns = [c for c in back.columns if c.startswith(table)]
        assert len(columns) >= 70
        assert back.where(periods).where(" OR ".join(f"`{c}` IS NOT NULL" for c in columns)).count() == 0


def test_dictionary_is_read_from_a_header(spark, tmp_path):
    (tmp_path / "label_dictionary.csv").write_text("Total,Alder,Total\n")
    found = read_table(spark, str(tmp_path), "label_dictionary").collect()
    assert sorted(map(tuple, found)) == [(0, "Total"), (1, "Alder"), (2, "Total")]


def test_labelled_ingest_names_cells_by_their_own_period(spark, odd_dir):
    out = _fresh()
    cells = labelled.run_ingest_labelled(spark, odd_dir, out)
    headers = {(r.period, r.position) for r in spark.read.parquet(f"{odd_dir}/labelled_headers.parquet").collect()}
    got = cells.select("period", "position", "header").distinct().collect()
    assert all((r.period, r.position) in headers for r in got)
    assert not any(r.header.startswith((" ", "\u00a0", "\ufeff")) for r in got)


def test_table_written_once_survives_a_lost_marker(spark, odd_dir):
    from tallyscope.sources.reports import write_table_once

    out = _fresh()
    df = spark.read.parquet(f"{odd_dir}/areas.parquet")
    assert write_table_once(spark, df, out, "fp-1") is True
    os.remove(f"{out}/_INPUT_FINGERPRINT")  # simulate a run that died before writing the marker
    assert write_table_once(spark, df, out, "fp-1") is False
    assert open(f"{out}/_INPUT_FINGERPRINT").read().strip() == "fp-1"
    with pytest.raises(ValueError):
        write_table_once(spark, df, out, "fp-2")
