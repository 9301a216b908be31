"""Invariants that must hold whatever the data: consistency between reports and operators."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyscope.functions.measures import growth, projection, share
from tallyscope.operators.panel import align_snapshots, to_panel
from tallyscope.plans import areas
from tests.compare import assert_same_rows


def test_decliners_are_the_negative_part_of_the_ranking(spark, sf001):
    ranking = areas.growth_ranking(spark, sf001).collect()
    declining = areas.declining_entities(spark, sf001).collect()
    negative = sorted((r for r in ranking if r.growth is not None and r.growth < 0), key=lambda r: (r.growth, r.stusab))
    assert [r.stusab for r in declining] == [r.stusab for r in negative]
    assert [r.position for r in declining] == list(range(1, len(declining) + 1))


def test_top_k_is_a_prefix_of_the_ranking(spark, sf001):
    ranking = areas.growth_ranking(spark, sf001).collect()
    top = areas.top_growth_areas(spark, sf001, k=7).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in ranking[:7]]


PANEL_ROWS = [
    # (period, key, value); made up for the test, including a null key, a null value and a repeat.
    (2000, "a", "1.0"), (2010, "a", "2.0"), (2020, "a", "3.0"),
    (2000, "b", "5.0"), (2020, "b", "6.0"),
    (2000, "c", None), (2010, "c", "1.0"), (2020, "c", "1.0"),
    (2000, None, "9.0"), (2010, None, "9.0"), (2020, None, "9.0"),
    (2000, "d", "1.0"), (2000, "d", "2.0"), (2010, "d", "1.0"), (2020, "d", "1.0"),
]


def _panel_frame(spark):
    return spark.createDataFrame(PANEL_ROWS, "period int, key string, v string").select(
        "period", "key", F.col("v").cast("decimal(18,1)").alias("value")
    )


def test_panel_equals_join_on_unique_keys_and_ignores_partitioning(spark):
    df = _panel_frame(spark)
    unique = df.where(F.col("key") != "d")
    summed = to_panel(unique, ["key"]).collect()
    joined = align_snapshots(unique, ["key"]).collect()
    assert_same_rows(summed, joined)
    assert {r.key for r in summed} == {"a", "c"}
    assert_same_rows(to_panel(df, ["key"]).collect(), to_panel(df.repartition(5), ["key"]).collect())
    d = [r for r in to_panel(df, ["key"]).collect() if r.key == "d"][0]
    assert float(d.pop_2000) == 3.0
    assert len([r for r in align_snapshots(df, ["key"]).collect() if r.key == "d"]) == 2


def test_missing_slices_give_one_row_of_nulls(spark, sf001):
    row = areas.region_totals(spark, sf001, region="Atlantis").collect()
    assert len(row) == 1 and row[0].pop_2000 is None and row[0].zone == "Atlantis"
    merged = areas.merged_division_totals(spark, sf001, divisions=("Atlantis", "South_Atlantic")).first()
    alone = areas.division_totals(spark, sf001, division="South_Atlantic", name="x").first()
    assert merged.pop_2020 == alone.pop_2020
    strict = areas.strict_merged_zone_totals(spark, sf001, first="Atlantis").first()
    assert strict.pop_2020 is None


def _round1(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**9, 10**9), st.integers(-10**9, 10**9)),
        min_size=1,
        max_size=40,
    )
)
def test_exact_rounding_property(spark, pairs):
    """Tenths from -1e8 to 1e8: growth, projection and share equal Python's exact decimal rounding."""
    df = spark.createDataFrame(pairs, "a long, b long").select(
        (F.col("a").cast("decimal(18,1)") / 10).cast("decimal(18,1)").alias("a"),
        (F.col("b").cast("decimal(18,1)") / 10).cast("decimal(18,1)").alias("b"),
    )
    rows = df.select("a", "b", growth("a", "b").alias("g"), projection("a", "b").alias("p"), share("b", "a").alias("s")).collect()
    for r in rows:
        a, b = Decimal(r.a), Decimal(r.b)
        if a == 0:
            assert r.g is None and r.p is None and r.s is None
            continue
        assert r.g == _round1((b - a) / a * 100), (a, b)
        assert r.p == _round1(b * b / a), (a, b)
        assert r.s == _round1(100 * b / a), (a, b)


def test_command_line_resolves_queries():
    from tallyscope.__main__ import resolve
    from tallyscope.streaming import jobs

    assert resolve("areas.growth_ranking") is areas.growth_ranking
    assert resolve("streaming.jobs.stream_load_monitor") is jobs.stream_load_monitor
