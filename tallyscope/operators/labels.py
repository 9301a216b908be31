"""Label dictionaries: ordered measure labels made unique for use as column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.functions.text import header_key


def unique_labels(dictionary: DataFrame) -> DataFrame:
    """``position``, ``label`` and ``unique_label``.

    A label equal, ignoring case, to one at an earlier position gets ``_n``
    appended, ``n`` being its occurrence number (2 for the second); labels are
    otherwise kept whole.
    """
    nth = F.row_number().over(Window.partitionBy(F.lower("label")).orderBy("position"))
    return dictionary.select(
        F.col("position").cast("int").alias("position"),
        "label",
        F.when(nth == 1, F.col("label")).otherwise(F.concat(F.col("label"), F.lit("_"), nth.cast("string"))).alias(
            "unique_label"
        ),
    )


def match_headers(headers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Reduce each header to a bare key and find the first dictionary position with that label.

    Matching ignores case; ``first_position`` is null when no label matches.
    """
    firsts = dictionary.groupBy(F.lower("label").alias("_k")).agg(F.min("position").cast("int").alias("first_position"))
    keyed = headers.select(
        F.col("period").cast("int").alias("period"),
        F.col("position").cast("int").alias("position"),
        header_key("header").alias("key"),
    )
    return keyed.join(firsts, F.lower(keyed["key"]) == firsts["_k"], "left").select(
        "period", "position", "key", "first_position"
    )


def relabel_columns(df: DataFrame, columns: list[str], labels: list[str], keep: list[str] | None = None) -> DataFrame:
    """Give the i-th of ``columns`` the i-th label, in one projection.

    Fails up front when the two lists differ in length; ``keep`` columns are
    passed through first, unchanged.
    """
    if len(columns) != len(labels):
        raise ValueError(f"{len(labels)} labels for {len(columns)} columns")
    return df.select(*(keep or []), *[F.col(c).alias(lab) for c, lab in zip(columns, labels)])
