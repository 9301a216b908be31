"""The tree of subtotals inside a coded record, and counts recovered through it.

Every count but the totals at the top is a part of exactly one subtotal, and a
subtotal equals the sum of its parts.  A missing count can therefore be read
off its neighbours: upwards from its own parts, or downwards from the subtotal
above it less the parts beside it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.measures import MEASURES, P1_MEASURES, P2_MEASURES, parse_measure

# Subtotals of the first table by cell number, with the cells that they add up.
_PARTS: dict[int, tuple[int, ...]] = {
    1: (2, 9),
    2: tuple(range(3, 9)),
    9: (10, 26, 47, 63, 70),
    10: tuple(range(11, 26)),
    26: tuple(range(27, 47)),
    47: tuple(range(48, 63)),
    63: tuple(range(64, 70)),
    70: (71,),
}


def _named(measures: tuple[str, ...], parts: Mapping[int, tuple[int, ...]], shift: int = 0) -> dict[str, tuple[str, ...]]:
    return {measures[total + shift - 1]: tuple(measures[p + shift - 1] for p in cells) for total, cells in parts.items()}


#: Each subtotal of the first table and its parts.
P1_SUBTOTALS = _named(P1_MEASURES, _PARTS)
#: The second table: its total splits into the origin group and everyone else, who then follow the first table.
P2_SUBTOTALS = _named(P2_MEASURES, {1: (2, 3)}) | _named(P2_MEASURES, _PARTS, shift=2)
SUBTOTALS = P1_SUBTOTALS | P2_SUBTOTALS
#: The subtotal that each part belongs to.
SUBTOTAL_OF = {part: total for total, parts in SUBTOTALS.items() for part in parts}


_PLACE = {m: k for k, m in enumerate(MEASURES)}
_TOTALS = tuple(SUBTOTALS)


def _places(names: Iterable[str | None], among: Mapping[str, int]) -> Column:
    """An array of the places of names; -1 for None, which ``get`` turns into null."""
    return F.array(*[F.lit(-1 if name is None else among[name]) for name in names])


def with_recoveries(records: DataFrame) -> DataFrame:
    """Adds ``recovered``, an array of ``(measure, value, source)`` for the missing counts that others give away.

    Text that does not parse counts as missing.  The sum of a count's own parts
    comes first (source ``parts``), then the subtotal above it less the parts
    beside it (source ``subtotal``).  Either needs all the counts it uses, and
    only delivered ones are used.  A negative result recovers nothing.
    Null for records that lack no count.
    """
    rules = {total: k for k, total in enumerate(_TOTALS)}
    parts = F.array(*[_places(SUBTOTALS[total], _PLACE) for total in _TOTALS])
    own = _places([m if m in rules else None for m in MEASURES], rules)
    above = _places([SUBTOTAL_OF.get(m) for m in MEASURES], rules)
    names, totals = F.array(*map(F.lit, MEASURES)), _places(_TOTALS, _PLACE)
    nothing = F.lit(0).cast("decimal(38,1)")

    def value(place: Column) -> Column:
        return F.get("_counts", place)

    def part_sum(places: Column) -> Column:
        gaps = F.size(F.filter(places, lambda p: value(p).isNull()))
        present = F.aggregate(places, nothing, lambda total, p: (total + F.coalesce(value(p), nothing)).cast("decimal(38,1)"))
        return F.struct(gaps.alias("gaps"), present.alias("present"))

    def recover(place: Column) -> Column:
        below, up = F.get("_sums", F.get(own, place)), F.get("_sums", F.get(above, place))
        from_parts = F.when(below["gaps"] == 0, below["present"])
        from_total = F.when(up["gaps"] == 1, value(F.get(totals, F.get(above, place))) - up["present"])
        return F.struct(
            F.get(names, place).alias("measure"),
            F.coalesce(from_parts, from_total).cast("decimal(18,1)").alias("value"),
            F.when(from_parts.isNotNull(), "parts").otherwise("subtotal").alias("source"),
        )

    counted = records.withColumn("_counts", F.array(*[parse_measure(m) for m in MEASURES]))
    missing = F.filter(F.sequence(F.lit(0), F.lit(len(MEASURES) - 1)), lambda p: value(p).isNull())
    summed = counted.withColumn("_missing", missing).withColumn("_sums", F.when(F.size("_missing") > 0, F.transform(parts, part_sum)))
    found = F.filter(F.transform("_missing", recover), lambda cell: cell["value"] >= 0)
    return summed.select(*records.columns, F.when(F.size("_missing") > 0, found).alias("recovered"))
