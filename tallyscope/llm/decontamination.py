"""Removal of benchmark passages from training texts, found with a full-text index per training shard.

The words of a shard (a batch of documents) that occur in some benchmark phrase
become numbers, every other word a break.  Runs too short for any phrase are
left out, the rest is indexed: suffix array, Burrows-Wheeler transform and
wavelet ranks.  All phrases are searched backwards at once, their occurrences
located through sampled suffix positions, and the word spans merged per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm.tables import saved
from tallyscope.llm.text_arrays import LOWER, pieces, span_hashes, utf8, word_spans
from tallyscope.sources.tables import read_table

#: Words are runs of letters, digits and everything beyond ASCII.
IN_WORD = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])

#: Memory that the phrases searched for in one pass over the documents may take.
BLOCK_BYTES = 64 << 20


class WaveletRanks:
    """Counts of a symbol before a position, from one table of bit counts per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1 == 1
            counts = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, len(symbols) - int(counts[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        starts = np.zeros_like(ends)
        for bit, counts, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            starts = np.where(one, zeros + counts[starts], starts - counts[starts])
            ends = np.where(one, zeros + counts[ends], ends - counts[ends])
        return ends - starts


class FullTextIndex:
    """An index over a sequence of numbers (0 is a break) that answers where given phrases occur."""

    SAMPLED = 16

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        symbols = np.append(symbols + 1, 0)  # 0 ends the text, 1 is a break
        order = np.argsort(symbols, kind="stable")
        rank = np.zeros(len(symbols), np.int64)
        rank[order] = np.cumsum(np.append(0, np.diff(symbols[order]) != 0))
        width = 1
        while rank[order[-1]] < len(symbols) - 1:
            after = np.zeros_like(rank)
            after[:-width] = rank[width:] + 1
            pairs = rank * (len(symbols) + 1) + after
            order = np.argsort(pairs, kind="stable")
            rank[order] = np.cumsum(np.append(0, np.diff(pairs[order]) != 0))
            width *= 2
        self.last = symbols[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(symbols, minlength=n_symbols + 1)))
        self.ranks = WaveletRanks(self.last, n_symbols + 1)
        self.sampled = np.where(order % self.SAMPLED == 0, order, -1)

    def rows(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: for each phrase (a row, filled up on the right) its rows [start, end) of sorted suffixes."""
        starts = np.zeros(len(phrases), np.int64)
        ends = np.full(len(phrases), len(self.last), np.int64)
        for column in reversed(range(phrases.shape[1])):
            at = np.flatnonzero((column < lengths) & (starts < ends))
            symbols = phrases[at, column] + 1
            starts[at] = self.before[symbols] + self.ranks.rank(symbols, starts[at])
            ends[at] = self.before[symbols] + self.ranks.rank(symbols, ends[at])
        return starts, ends

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back through the text to the next sampled position."""
        rows, steps, found = rows.copy(), 0, np.full(len(rows), -1, np.int64)
        while (open_ := np.flatnonzero(found < 0)).size:
            at = self.sampled[rows[open_]]
            found[open_[at >= 0]] = at[at >= 0] + steps
            open_ = open_[at < 0]
            symbols = self.last[rows[open_]]
            rows[open_] = self.before[symbols] + self.ranks.rank(symbols, rows[open_])
            steps += 1
        return found


class Phrases:
    """The search phrases of benchmark items: all runs of ``window`` words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        names = sorted({name for name, _ in items})
        numbers = {name: k for k, name in enumerate(names)}
        texts = pa.array([text for _, text in items], pa.large_string())
        data, bounds = utf8(texts)
        data = LOWER[data]
        starts, ends = word_spans(data, bounds, IN_WORD)
        hashes = span_hashes(data, starts, ends)
        self.vocabulary, words = np.unique(hashes, return_inverse=True)
        rows, lengths, owners, spellings = [], [], [], []
        cuts = np.searchsorted(starts, bounds)
        for (name, _), first, end in zip(items, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            size = min(window, end - first)
            for at in range(first, end - size + 1 if size else first):
                rows.append(np.pad(words[at : at + size] + 1, (0, window - size)))
                lengths.append(size)
                owners.append(numbers[name])
                spellings.append(b" ".join(data[s:e].tobytes() for s, e in zip(starts[at : at + size], ends[at : at + size], strict=True)))
        self.names, self.spellings = names, spellings
        self.rows = np.array(rows, np.int64).reshape(-1, window)
        self.lengths, self.owners = np.array(lengths, np.int64), np.array(owners, np.int64)

    def occurrences(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (phrase, number of its first word) over the words of lower-cased texts that begin at ``cuts``."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(starts) or not len(self.rows):
            return nothing
        hashes = span_hashes(data, starts, ends)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == hashes
        opens = known.copy()
        opens[1:] &= ~known[:-1]
        fresh = cuts[cuts < len(starts)]
        opens[fresh] = known[fresh]
        run = np.cumsum(opens)[known]
        words = np.flatnonzero(known)
        long_enough = np.bincount(run)[run] >= self.lengths.min()
        words, run = words[long_enough], run[long_enough]
        if not len(words):
            return nothing
        breaks = np.flatnonzero(np.diff(run)) + 1
        symbols = np.insert(place[words] + 1, breaks, 0)
        origin = np.insert(words, breaks, -1)
        index = FullTextIndex(symbols, len(self.vocabulary) + 1)
        first, last = index.rows(self.rows, self.lengths)
        counts = np.maximum(last - first, 0)
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[phrase]
        at = origin[index.locate(rows)]
        same = [
            self.spellings[p] == b" ".join(data[s:e].tobytes() for s, e in zip(starts[w : w + n], ends[w : w + n], strict=True))
            for p, w, n in zip(phrase.tolist(), at.tolist(), self.lengths[phrase].tolist(), strict=True)
        ]
        return phrase[same], at[same]


_SPAN = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])
_FOUND = "n_words bigint, spans array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>, items array<string>"


def _merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans that overlap or touch, by their words, become one."""
    merged: list[tuple[int, int, int, int]] = []
    for first, last, start, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            before = merged.pop()
            first, last, start, end = before[0], max(last, before[1]), before[2], max(end, before[3])
        merged.append((first, last, start, end))
    return merged


def _scan(phrases: Phrases, keep: list[str]):
    """A function for mapInArrow: adds what these phrases find to what earlier passes found."""

    def one(piece: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = utf8(piece.column("text"))
        data = LOWER[data]
        starts, ends = word_spans(data, bounds, IN_WORD)
        cuts = np.searchsorted(starts, bounds)
        phrase, at = phrases.occurrences(data, starts, ends, cuts[:-1])
        owner = np.searchsorted(cuts, at, "right") - 1
        earlier = "spans" in piece.schema.names
        spans = [[tuple(s.values()) for s in row] for row in piece.column("spans").to_pylist()] if earlier else [[] for _ in range(piece.num_rows)]
        items = piece.column("items").to_pylist() if earlier else [[] for _ in range(piece.num_rows)]
        for row in np.unique(owner).tolist():
            own = owner == row
            characters = np.append(0, np.cumsum(data[bounds[row] : bounds[row + 1]] & 0xC0 != 0x80))
            first = np.unique(at[own])
            last = np.zeros_like(first)
            np.maximum.at(last, np.searchsorted(first, at[own]), at[own] + phrases.lengths[phrase[own]])
            places = first - cuts[row], last - cuts[row], characters[starts[first] - bounds[row]], characters[ends[last - 1] - bounds[row]]
            spans[row] = _merged([*spans[row], *zip(*(p.tolist() for p in places), strict=True)])
            items[row] = sorted({*items[row], *(phrases.names[k] for k in phrases.owners[phrase[own]].tolist())})
        spans = [[dict(zip(("first", "last", "start", "end"), s, strict=True)) for s in row] for row in spans]
        found = [pa.array(np.diff(cuts), pa.int64()), pa.array(spans, pa.list_(_SPAN)), pa.array(items, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays([piece.column(c) for c in keep] + found, [*keep, "n_words", "spans", "items"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield one(piece)

    return run


def _phrase_bytes(text: str, window: int) -> int:
    """About how much memory the phrases of an item take while they are made: each word begins one and is spelled in ``window``."""
    data, bounds = utf8(pa.array([text], pa.large_string()))
    return len(word_spans(data, bounds, IN_WORD)[0]) * (16 * window + 300) + window * len(data)


def _blocks(benchmark: DataFrame, window: int, most_bytes: int) -> Iterator[tuple[list[tuple[str, str]], bool]]:
    """Runs of items, and whether a run is the last; it is emptied when the next is asked for."""
    block, size = [], 0
    for item in benchmark.selectExpr("coalesce(cast(item_id AS string), '')", "coalesce(text, '')").toLocalIterator():
        own = _phrase_bytes(item[1], window)
        if block and size + own > most_bytes:
            yield block, False
            block.clear()
            size = 0
        block.append(tuple(item))
        size += own
    yield block, True


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, keep: list[str], window: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Where phrases of benchmark items occur in the texts of documents.

    Reads ``text`` of documents, ``item_id`` and ``text`` of the benchmark.
    Returns one row per document with the columns named in ``keep`` and
    ``n_words``; ``spans``, merged, each with its words [first, last) and
    characters [start, end); ``items``, the sorted ids of the items found.  A
    null text has no words, a null item_id reads as ''; repeated rows each keep
    their result.  The benchmark is searched for in blocks of items whose phrases
    take about ``block_bytes`` of memory, or of one item if it takes more.  What a
    pass finds is written before the next block is read, so that a task and the
    driver hold one block at a time.
    """
    kind = {field.name: field.dataType.simpleString() for field in documents.schema.fields}
    clash = {"n_words", "spans", "items"} & {*keep}
    if clash:
        raise ValueError(f"columns to keep have the names of results: {sorted(clash)}")
    found = documents.select(*dict.fromkeys([*keep, "text"]))
    for block, last in _blocks(benchmark, window, block_bytes):
        names = keep if last else list(dict.fromkeys([*keep, "text"]))
        schema = "".join(f"`{name}` {kind[name]}, " for name in names) + _FOUND
        found = found.mapInArrow(_scan(Phrases(block, window), names), schema)
        if not last:
            found = saved(found, "benchmark_text")
    return found


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of ten words that a benchmark item also has."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["last"] - span["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
