"""Measure parsing and the exact growth, projection, share and trend arithmetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyscope.functions.measures import growth, linear_trend, parse_measure, projection, share


@pytest.mark.parametrize(
    "text,expected",
    [
        (" 812 ", 812.0),
        ("1,204", None),
        ("", None),
        (None, None),
        ("5.2500E+02", 525.0),
        ("12.0", 12.0),
        ("+5", 5.0),
        ("-3.25", -3.3),
        ("1.25", 1.3),
        (".5", 0.5),
        ("5.", 5.0),
        ("\t7\n", 7.0),
        (" 12", 12.0),
        ("n/a", None),
        ("NaN", None),
        ("1.5E7", 15000000.0),
        ("0.05", 0.1),
        ("-0.04", 0.0),
        ("99999999999999999999", None),
    ],
)
def test_parse_measure(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(parse_measure("s").cast("double").alias("v")).first()
    assert row.v == expected


# (old, new, growth %, projected next value), from hand arithmetic.
PAIRS = [
    (2000, 2001, 0.1, 2002.0),
    (2000, 1999, -0.1, 1998.0),
    (10000, 9996, 0.0, 9992.0),
    (80, 29, -63.8, 10.5),
    (20, 43, 115.0, 92.5),
    (5, 0, -100.0, 0.0),
    (0, 5, None, None),
    (None, 5, None, None),
    (5, None, None, None),
]


@pytest.mark.parametrize("old,new,g,proj", PAIRS)
def test_growth_and_projection(spark, old, new, g, proj):
    df = spark.createDataFrame([(old, new)], "a int, b int")
    a, b = F.col("a").cast("decimal(18,1)"), F.col("b").cast("decimal(18,1)")
    row = df.select(growth(a, b).alias("g"), projection(a, b).alias("p")).first()
    assert row.g == g
    assert row.p == proj
    if row.g is not None:
        assert str(row.g) != "-0.0"


def test_growth_brute_force(spark):
    """Exact half-away-from-zero rounding against Python's decimal arithmetic on a grid of pairs."""
    from decimal import ROUND_HALF_UP, Decimal

    pairs = [(a, b) for a in range(1, 60) for b in range(0, 120, 7)]
    df = spark.createDataFrame(pairs, "a int, b int").select(
        "a", "b", growth(F.col("a").cast("decimal(18,1)"), F.col("b").cast("decimal(18,1)")).alias("g"),
        projection(F.col("a").cast("decimal(18,1)"), F.col("b").cast("decimal(18,1)")).alias("p"),
    )
    for r in df.collect():
        a, b = Decimal(r.a), Decimal(r.b)
        g = ((b - a) / a * 100).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        p = (b * b / a).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert r.g == float(g), (r.a, r.b)
        assert r.p == float(p), (r.a, r.b)


def test_share_and_trend(spark):
    df = spark.createDataFrame([(1, 8, 10, 20, 30), (0, 0, 1, 2, 4), (3, None, 1, None, 3)], "p int, w int, a int, b int, c int")
    rows = df.select(
        share(F.col("p").cast("decimal(18,1)"), F.col("w").cast("decimal(18,1)")).alias("s"),
        linear_trend(*[F.col(c).cast("decimal(18,1)") for c in "abc"]).alias("t"),
    ).collect()
    assert rows[0].s == 12.5 and rows[0].t == 40.0
    assert rows[1].s is None and rows[1].t == 5.3
    assert rows[2].s is None and rows[2].t is None


def test_decimal_text_keeps_scale(spark):
    from tallyscope.functions.measures import decimal_text

    row = spark.createDataFrame([("14604",)], "s string").select(decimal_text(parse_measure("s")).alias("t")).first()
    assert row.t == "14604.0"


def test_register_views(spark, sf001):
    from tallyscope.sources.tables import register_views

    names = register_views(spark, sf001)
    assert "coded_records" in names
    assert spark.sql("SELECT count(*) AS n FROM zone_definitions").first().n > 0
