"""Web captures judged by the URL lists that were in force when they were fetched.

List entries are dated: a host (or a domain with all its hosts) enters a list
on one day and leaves it on another.  The entries become intervals of validity,
and each capture is joined with those that cover its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.llm.tables import saved


def host_of(url: Column) -> Column:
    """The lower-cased host of an address without user, port or final dot; null if it has none."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"(:\d*)?$", "")
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """From dated changes to intervals.

    ``entries`` has ``list_name``, ``host``, ``action`` (``block`` or ``allow``),
    ``change`` (``add`` or ``remove``) and ``changed_at``.  An addition is valid
    from its time until the next change of the same list and host, or without end
    (``valid_to`` null).  Of changes at one time the last in alphabetical order
    counts: a removal wins over an addition, ``block`` over ``allow``.  Rows
    without a host or a time are left out.
    """
    order = Window.partitionBy("list_name", "host").orderBy("changed_at", "change", "action")
    return (
        entries.select("list_name", F.lower("host").alias("host"), "action", "change", "changed_at")
        .where("host IS NOT NULL AND changed_at IS NOT NULL")
        .withColumn("valid_to", F.lead("changed_at").over(order))
        .where("change = 'add' AND (valid_to IS NULL OR valid_to > changed_at)")
        .selectExpr("list_name", "host", "action", "changed_at AS valid_from", "valid_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, keep: list[str]) -> DataFrame:
    """Which lists block each capture, as they stood when it was fetched.

    ``captures`` has ``url`` and ``fetched_at``.  Returns one row per capture with
    the columns named in ``keep``, ``host``, ``blocked_by`` (sorted names of the
    lists that block it) and ``blocked``.  In each list the entry for the longest
    matching host decides.  A capture without a host or a time is not blocked.

    Entries are gathered once per host, not per capture, so a host with very many
    captures costs one row that is joined to them.
    """
    rows = captures.select(*[F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)], host_of(F.col("url")).alias("host"), F.col("fetched_at").alias("at"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    hosts = rows.where("host IS NOT NULL").select("host").distinct().withColumn("domain", F.explode(domains))
    entry = F.struct(F.length("domain").alias("length"), "list_name", "action", "valid_from", "valid_to")
    known = (
        hosts.join(validity_intervals(entries).withColumnRenamed("host", "domain"), "domain")
        .groupBy("host").agg(F.collect_list(entry).alias("entries"))
    )
    joined = rows.join(saved(known, "listed-hosts"), "host", "left")
    active = F.filter("entries", lambda e: (e["valid_from"] <= F.col("at")) & (e["valid_to"].isNull() | (F.col("at") < e["valid_to"])))
    joined = joined.withColumn("active", F.coalesce(active, F.array().cast(known.schema["entries"].dataType)))
    nearest = lambda e: ~F.exists("active", lambda other: (other["list_name"] == e["list_name"]) & (other["length"] > e["length"]))
    blocking = F.filter("active", lambda e: (e["action"] == "block") & nearest(e))
    blocked_by = F.array_sort(F.array_distinct(F.transform(blocking, lambda e: e["list_name"])))
    return joined.select(*[F.col(f"kept_{k}").alias(c) for k, c in enumerate(keep)], "host", blocked_by.alias("blocked_by"), (F.size(blocked_by) > 0).alias("blocked"))
