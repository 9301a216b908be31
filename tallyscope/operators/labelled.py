"""Labelled snapshots: rows of named units whose cells follow each period's own header list.

Headers differ between periods (spelling, indentation, even the table), so a
cell is only ever named through the header of its own period and position.
The header table is a small dimension (one row per period and position);
joins against it broadcast it after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.measures import parse_measure
from tallyscope.functions.text import strip_indent
from tallyscope.sources.tables import distinct_records


def distinct_rows(rows: DataFrame) -> DataFrame:
    return distinct_records(rows, "row_id")


def long_cells(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per distinct labelled row and cell that has a header in its period.

    ``position`` is the header position (the first cell is 1), ``header`` the
    header without its leading byte-order mark and indentation, ``value`` the
    parsed cell (``decimal(18,1)``).
    """
    cells = distinct_rows(rows).select(
        "row_id", "period", "label", F.posexplode("cells").alias("pos", "text")
    )
    cells = cells.withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")
    hdr = headers.select("period", F.col("position").cast("int").alias("position"), strip_indent("header").alias("header"))
    return cells.join(hdr, ["period", "position"], "inner").select(
        "row_id", "period", "label", "position", "header", parse_measure("text").alias("value")
    )


def cells_under(rows: DataFrame, headers: DataFrame, chosen) -> DataFrame:
    """Parsed cells of distinct rows whose header (raw text) satisfies ``chosen``.

    Only the chosen header positions are looked up, so rows are not exploded
    into every cell.
    """
    picked = headers.where(chosen).select("period", F.col("position").cast("int").alias("position"))
    joined = rows.select("row_id", "period", "label", "cells").join(picked, "period", "inner")
    cells = joined.select(
        "row_id", "period", "label", "position", parse_measure(F.element_at("cells", F.col("position"))).alias("value")
    )
    # Copies are dropped last, so that only the chosen cells are shuffled.
    return cells.distinct()


def total_cells(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Each distinct row's cell under the header exactly ``total`` of its period."""
    return cells_under(rows, headers, F.col("header") == "total")
