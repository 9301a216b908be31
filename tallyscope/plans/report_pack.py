"""A pack of reports straight from headed CSV snapshots: any measure over any periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.functions.measures import MEASURES, as_double, growth, parse_measure
from tallyscope.operators.zones import periods_frame, zone_list, zone_members
from tallyscope.sources.csv_files import header_dictionary, read_period_text, stack_by_name
from tallyscope.sources.reports import read_csv_report, write_csv_report
from tallyscope.sources.tables import CODED_IDENTIFIERS, CODED_TRAILERS, distinct_records

_LEVELS = ["level", "name"]


def measure_label(spark: SparkSession, labels: str, columns: Sequence[str], measure: str) -> str:
    """The dictionary label of a measure, its place among the measure columns deciding; fails unless their numbers agree."""
    names = [c for c in columns if c.lower() not in CODED_IDENTIFIERS + CODED_TRAILERS]
    found = [row.label for row in header_dictionary(spark, labels).orderBy("position").collect()]
    if len(found) != len(names):
        raise ValueError(f"{labels} has {len(found)} labels for {len(names)} measures")
    return found[names.index(measure)]


def entity_totals(values: DataFrame, zones: DataFrame, periods: Sequence[int]) -> DataFrame:
    """``level``, ``name``, ``period`` and ``total``: overall, per zone, and per area with rows in every period.

    ``values`` holds ``period``, ``stusab``, ``region``, ``division`` and
    ``value``.  They are summed once per combination of area and geography; all
    levels start from there.  Every entity has a row for every period.
    """
    groups = values.groupBy("period", "stusab", "region", "division").agg(F.sum("value").alias("value")).checkpoint()
    everything = groups.select(F.lit("total").alias("level"), F.lit("all").alias("name"), "period", "value")
    in_zones = zone_members(groups, zones, ("period", "stusab", "region", "division"))
    zoned = in_zones.select(F.lit("zone").alias("level"), F.col("zone").alias("name"), "period", "value")
    seen = groups.where("stusab IS NOT NULL").groupBy("stusab").agg(F.count_distinct("period").alias("n")).where(F.col("n") == len(periods))
    in_areas = groups.join(seen, "stusab").select(F.lit("area").alias("level"), F.col("stusab").alias("name"), "period", "value")
    sums = everything.unionByName(zoned).unionByName(in_areas).groupBy(*_LEVELS, "period").agg(F.sum("value").alias("total"))
    overall = values.sparkSession.range(1).select(F.lit("total").alias("level"), F.lit("all").alias("name"))
    declared = zone_list(zones).select(F.lit("zone").alias("level"), F.col("zone").alias("name"))
    entities = overall.unionByName(declared).unionByName(seen.select(F.lit("area").alias("level"), F.col("stusab").alias("name")))
    return periods_frame(entities, periods).join(sums, [*_LEVELS, "period"], "left")


def report_pack(
    spark: SparkSession,
    snapshots: Mapping[int, str],
    labels: str,
    zones: DataFrame,
    out_dir: str,
    periods: Sequence[int] | None = None,
    measure: str = MEASURES[0],
) -> DataFrame:
    """Totals and growth of one measure over the given periods, in their order.

    ``snapshots`` maps each period to its folder of headed CSV; folders are read
    one by one as text and stacked by column name.  ``labels`` is a CSV file or
    folder whose header line is the label dictionary.  ``periods`` defaults to
    all of ``snapshots`` in ascending order.  Growth compares with the period
    listed before.  The report is written to ``out_dir`` as headed CSV, where it
    takes the place of an earlier one (``read_csv_report`` returns the newest).
    """
    periods = list(periods or sorted(snapshots))
    folders = [read_period_text(spark, snapshots[p]) for p in periods]
    label = measure_label(spark, labels, folders[0].columns, measure)
    geography = ["stusab", "region", "division"]
    parts = [
        folder.select("record_id", F.lit(p).alias("period"), *geography, parse_measure(measure).alias("value"))
        for p, folder in zip(periods, folders, strict=True)
    ]
    values = distinct_records(stack_by_name(parts))
    totals = entity_totals(values, zones, periods)
    before = {new: old for old, new in pairwise(periods)}
    wide = totals.groupBy(*_LEVELS).agg(F.map_from_entries(F.collect_list(F.struct("period", "total"))).alias("by_period"))
    rows = [
        F.struct(
            F.lit(p).alias("period"),
            F.col("by_period")[p].alias("total"),
            (growth(F.col("by_period")[before[p]], F.col("by_period")[p]) if p in before else F.lit(None).cast("double")).alias("growth"),
        )
        for p in periods
    ]
    report = wide.select(*_LEVELS, F.inline(F.array(*rows)))
    report = report.select(*_LEVELS, "period", F.lit(label).alias("label"), as_double("total").alias("total"), "growth").checkpoint()
    write_csv_report(report.orderBy("level", "name", "period"), out_dir)
    return report
