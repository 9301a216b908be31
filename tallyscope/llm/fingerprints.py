"""Document fingerprints that tell how far two versions differ: invertible Bloom lookup tables of paragraph digests.

A paragraph's digest is added to three cells of a small table.  Subtracting the
tables of two versions cancels the paragraphs they share; cells left with a
single digest give it away, which frees further cells, until all that differs is
recovered.  If it does not fit the table, larger ones are tried.

Paragraphs end with a line or a sentence.  Long ones are cut further at places
chosen by the bytes before them, so that a change moves only the cuts near it and
the rest keeps its digests, in any script and with or without stops.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyscope.llm.text_arrays import mixed, pieces, span_hashes, utf8, word_spans

#: Paragraphs end with a line, and long ones are divided at the ends of sentences.
IN_PARAGRAPH = np.array([b not in b"\r\n.!?" for b in range(256)])
#: Bytes of a paragraph before its first possible cut, and bytes whose hash speaks for or against a cut behind them.
WHOLE, DECIDING = 32, 16
#: Of so many places in a row (a power of two), the one with the least hash becomes a cut.
PLACES = 64
#: Cells of a published fingerprint, a multiple of three.  Subtracted from another, it gives back 4 differing paragraphs
#: in 9 of 10 cases, 8 in fewer than half, and never more than 10 or so.
CELLS = 12
_SEEDS = np.array([0x1B873593CC9E2D51, 0x52DCE729E6546B64, 0x38495AB5A1B2C3D4], np.uint64)


def divided(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans, with those of ``WHOLE + PLACES`` bytes and more cut so that no ``PLACES`` places in a row lack a cut."""
    long = np.flatnonzero(ends - starts >= WHOLE + PLACES)
    if not len(long):
        return starts, ends
    counts = ends[long] - starts[long] - WHOLE
    owner = np.repeat(np.arange(len(long)), counts)
    places = np.arange(len(owner)) + (starts[long] + WHOLE - np.cumsum(counts) + counts)[owner]
    # The hash above, the number of the place below: the least of these is the first place with the least hash.
    below = np.uint64(40)
    least = span_hashes(data, places - DECIDING, places) >> below << below | np.arange(len(places), dtype=np.uint64)
    width = 1
    while width < PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = least[owner[: len(least)] == owner[PLACES - 1 :]] & np.uint64((1 << 40) - 1)
    cuts = places[np.unique(least).astype(np.int64)]
    return np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))


@dataclass
class Paragraphs:
    """Distinct paragraph digests of some texts: the digests, the row of each, and how many a row has."""

    digests: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Paragraphs:
        data, bounds = utf8(texts)
        starts, ends = word_spans(data, bounds, IN_PARAGRAPH)
        written = np.append(0, np.cumsum(IN_PARAGRAPH[data] & (data != 32)))
        filled = written[ends] > written[starts]
        starts, ends = divided(data, starts[filled], ends[filled])
        digests = span_hashes(data, starts, ends)
        rows = np.searchsorted(bounds, starts, "right") - 1
        order = np.lexsort((digests, rows))
        digests, rows = digests[order], rows[order]
        fresh = np.append(True, (digests[1:] != digests[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]
        return cls(digests[fresh], rows[fresh], np.bincount(rows[fresh], minlength=len(texts)))

    def only(self, chosen: np.ndarray) -> Paragraphs:
        """The paragraphs of the chosen rows, which are numbered anew."""
        place = np.full(len(self.counts), -1)
        place[chosen] = np.arange(len(chosen))
        rows = place[self.rows]
        return Paragraphs(self.digests[rows >= 0], rows[rows >= 0], self.counts[chosen])


@dataclass
class Tables:
    """A lookup table per row: how many digests each cell holds, their sum, and the sum of their checks."""

    cells: int
    held: np.ndarray
    sums: np.ndarray
    checks: np.ndarray

    @classmethod
    def of(cls, paragraphs: Paragraphs, cells: int) -> Tables:
        tables = cls(cells, *(np.zeros((len(paragraphs.counts), cells), kind) for kind in (np.int32, np.uint64, np.uint64)))
        tables.add(paragraphs.rows, paragraphs.digests, np.ones(len(paragraphs.rows), np.int32))
        return tables

    def add(self, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
        part = self.cells // 3
        factor = signs.astype(np.int64).view(np.uint64)
        for k, seed in enumerate(_SEEDS):
            at = rows * self.cells + k * part + (mixed(digests ^ seed) % np.uint64(part)).astype(np.int64)
            np.add.at(self.held.reshape(-1), at, signs)
            np.add.at(self.sums.reshape(-1), at, digests * factor)
            np.add.at(self.checks.reshape(-1), at, mixed(digests) * factor)

    def minus(self, other: Tables) -> Tables:
        return Tables(self.cells, self.held - other.held, self.sums - other.sums, self.checks - other.checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recovers what the tables hold: rows, digests, signs (-1: from what was subtracted), and which rows came out whole."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))]
        for _ in range(3 * self.cells):
            rows, cells = np.nonzero(np.abs(self.held) == 1)
            signs = self.held[rows, cells]
            factor = signs.astype(np.int64).view(np.uint64)
            digests = self.sums[rows, cells] * factor
            single = mixed(digests) == self.checks[rows, cells] * factor
            if not single.any():
                break
            rows, digests, signs = rows[single], digests[single], signs[single]
            order = np.lexsort((digests, rows))
            rows, digests, signs = rows[order], digests[order], signs[order]
            fresh = np.append(True, (digests[1:] != digests[:-1]) | (rows[1:] != rows[:-1]))
            found.append((rows[fresh], digests[fresh], signs[fresh]))
            self.add(rows[fresh], digests[fresh], -signs[fresh])
        whole = ~(self.held.any(axis=1) | self.sums.any(axis=1) | self.checks.any(axis=1))
        return *(np.concatenate(x) for x in zip(*found, strict=True)), whole

    def as_text(self) -> list[str]:
        """Each table as a string; equal tables have equal strings."""
        packed = np.concatenate([self.held.astype("<i4").view(np.uint8), self.sums.astype("<u8").view(np.uint8), self.checks.astype("<u8").view(np.uint8)], axis=1)
        return [base64.b64encode(row.tobytes()).decode() for row in packed]


def differences(left: Paragraphs, right: Paragraphs, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The paragraph digests that two versions do not share: their rows, digests and signs (1: only left, -1: only right)."""
    open_, found = np.arange(len(left.counts)), []
    while len(open_):
        rows, digests, signs, whole = Tables.of(left.only(open_), cells).minus(Tables.of(right.only(open_), cells)).peel()
        good = whole[rows]
        found.append((open_[rows[good]], digests[good], signs[good]))
        open_, cells = open_[~whole], 4 * cells
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def compare_versions(versions: DataFrame, keep: list[str], fingerprints: dict[str, str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Fingerprints of text columns and how alike pairs of them are.

    Returns the columns named in ``keep``; for every entry of ``fingerprints``
    (new name: text column) the fingerprint; for every entry of ``pairs`` (new name:
    two text columns) their likeness, the share of both texts' paragraphs that they have in common (1 if neither has any), and as ``<name>_paragraphs`` the digests that only one of them has.
    A null text counts as empty; repeated rows each keep their result.

    A stored fingerprint is for finding unchanged and slightly changed texts: two of
    them give back about 4 differing paragraphs, at most about 10.  Likeness and
    differing digests come from the texts themselves and have no such limit.
    """
    columns = list(dict.fromkeys([*fingerprints.values(), *(c for pair in pairs.values() for c in pair)]))
    kind = {field.name: field.dataType.simpleString() for field in versions.schema.fields}
    names = [*keep, *fingerprints, *pairs, *(f"{name}_paragraphs" for name in pairs)]

    def one(piece: pa.RecordBatch) -> pa.RecordBatch:
        known = {column: Paragraphs.of(piece.column(column)) for column in columns}
        printed = [pa.array(Tables.of(known[column], CELLS).as_text(), pa.string()) for column in fingerprints.values()]
        alike, lists = [], []
        for a, b in pairs.values():
            rows, digests, _ = differences(known[a], known[b])
            both, apart = known[a].counts + known[b].counts, np.bincount(rows, minlength=piece.num_rows)
            alike.append(pa.array(np.where(both > 0, 1 - apart / np.maximum(both, 1), 1.0)))
            order = np.lexsort((digests, rows))
            lists.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(apart)).astype(np.int32)), pa.array(digests[order].view(np.int64))))
        return pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), *printed, *alike, *lists], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, columns[0]):
                yield one(piece)

    schema = [f"`{c}` {kind[c]}" for c in keep] + [f"`{c}` string" for c in fingerprints] + [f"`{c}` double" for c in pairs] + [f"`{c}_paragraphs` array<bigint>" for c in pairs]
    return versions.select(*dict.fromkeys([*keep, *columns])).mapInArrow(run, ", ".join(schema))
