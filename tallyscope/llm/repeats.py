"""Long repeats: bytes of texts that stand somewhere else too, found with run-compressed suffix indexes.

Texts are cut into segments such that equal strings of the wanted length always
lie in segments with the same anchor, the smallest hash of the shorter strings
inside.  Segments with a common anchor are indexed together: suffixes are
sorted, the Burrows-Wheeler transform is kept as runs, and only where runs end
is it noted how far neighbouring suffixes agree.  Streaming through the text
from one noted place to the next gives every position's longest match.  What
lies under a long match is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm.tables import saved
from tallyscope.llm.text_arrays import pieces, raw_bytes, rolling_hashes, span_hashes
from tallyscope.sources.tables import read_table

#: Bytes of segments that share one index.
INDEX_BYTES = 1 << 18
#: Text that is cut into segments at a time, little enough for the processor's cache.
CUT_BYTES = 1 << 17
#: Segments with one anchor that together are longer than this are cut again, by longer anchors.
GROUP_BYTES = 1 << 20
#: Places share a number with the hash of what stands there, by their last bits.
_PLACE_BITS = 20
_KEY = ["a", "b"]
_KIND = ["anchor", "segment"]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    size = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 : width - 1 + size])


def segments(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cuts texts into overlapping segments: (start, end, anchor hash, whether the anchor occurs twice).

    Every string of ``length`` bytes lies in just one segment, whose anchor is
    the smallest hash of the string's own substrings of ``anchor`` bytes.
    """
    if len(data) < length:
        return (*np.zeros((3, 0), np.int64), np.zeros(0, bool))
    hashes = rolling_hashes(data, anchor) >> np.uint64(_PLACE_BITS + 1) << np.uint64(_PLACE_BITS)
    places = np.arange(len(hashes)) & (1 << _PLACE_BITS) - 1
    first = _lowest(hashes.view(np.int64) | places, length - anchor + 1)
    lowest = first >> _PLACE_BITS
    # A string that runs on into the next text is none.
    real = np.zeros(len(lowest) + 1, np.int64)
    long_enough = np.diff(bounds) >= length
    np.add.at(real, bounds[:-1][long_enough], 1)
    np.add.at(real, bounds[1:][long_enough] - length + 1, -1)
    real = np.cumsum(real[:-1]) > 0
    changes = np.append(True, lowest[1:] != lowest[:-1])
    changes[bounds[:-1][bounds[:-1] < len(changes)]] = True
    begins = np.flatnonzero(real & (changes | np.append(True, ~real[:-1])))
    lasts = np.flatnonzero(real & np.append(changes[1:] | ~real[1:], True))
    return begins, lasts + length, lowest[begins], first[begins] != first[lasts]


class RunIndex:
    """The Burrows-Wheeler transform of several texts as runs, with samples where runs meet.

    ``heads`` and ``tails`` are the places in the text of the first suffix of each run and of the last suffix of the run
    before it; ``agree`` says how many bytes the two have in common.  A text may stand for ``several`` equal ones.
    Places that agree in fewer than ``least`` bytes are not kept.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, several: np.ndarray, least: int = 1) -> None:
        n_texts = len(bounds) - 1
        # Each text ends in a symbol of its own, so that no match runs on into the next.
        ends = bounds[1:] + np.arange(n_texts)
        symbols = np.empty(len(data) + n_texts, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        symbols[inside] = data.astype(np.int64) + n_texts
        symbols[ends] = np.arange(n_texts)
        order, ranks = self._sorted_suffixes(symbols)
        last = symbols[order - 1]
        meet = np.flatnonzero(last[1:] != last[:-1]) + 1
        self.symbols, self.rows = last[np.append(0, meet)], np.append(0, meet)
        heads, tails = order[meet], order[meet - 1]
        # Most pairs part early, which the ranks of shorter strings tell at once.
        _, rank = [pair for pair in ranks if pair[0] <= least][-1]
        alike = rank[heads] == rank[tails]
        heads, tails = heads[alike], tails[alike]
        agree = self._agreement(ranks, heads, tails)
        self.heads, self.tails, self.agree = heads[agree >= least], tails[agree >= least], agree[agree >= least]
        self.size = len(symbols)
        self.starts = bounds[:-1] + np.arange(n_texts)
        self.whole = self.starts[several], ends[several]

    @staticmethod
    def _ranked(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in order of their keys, which have so many bits, and each place's rank; equal keys share one."""
        size = len(keys)
        own = size.bit_length()
        if bits + own < 64:
            keys = np.sort(keys << own | np.arange(size))
            order, keys = keys & (1 << own) - 1, keys >> own
        else:
            order = np.argsort(keys)
            keys = keys[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
        return order, rank

    @classmethod
    def _sorted_suffixes(cls, symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Suffixes in order, and numbers that tell strings of each length 1, 2, 4, ... apart."""
        size, width = len(symbols), int(symbols.max()).bit_length()
        two = symbols << width | np.append(symbols[1:], 0)
        if 4 * width + size.bit_length() < 64:
            order, rank = cls._ranked(two << 2 * width | np.append(two[2:], [0, 0])[:size], 4 * width)
            reach, names = 4, [(1, symbols), (2, two), (4, rank)]
        else:
            order, rank = cls._ranked(two, 2 * width)
            reach, names = 2, [(1, symbols), (2, rank)]
        bits = size.bit_length()
        while rank[order[-1]] < size - 1:
            behind = np.zeros(size, np.int64)
            behind[: max(size - reach, 0)] = rank[reach:] + 1
            order, rank = cls._ranked(rank << bits | behind, 2 * bits)
            reach *= 2
            names.append((reach, rank))
        return order, [(reach, name.astype(np.int32)) for reach, name in names]

    @staticmethod
    def _agreement(ranks: list[tuple[int, np.ndarray]], one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the common start of pairs of suffixes, longest steps first."""
        one, common = one.copy(), np.zeros(len(one), np.int64)
        other = other.copy()
        for reach, rank in reversed(ranks):
            most = len(rank) - 1
            same = (rank[np.minimum(one, most)] == rank[np.minimum(other, most)]) & (one <= most) & (other <= most)
            step = same * reach
            one, other, common = one + step, other + step, common + step
        return common

    def matching_statistics(self) -> np.ndarray:
        """For each place, the length of the longest string that starts there and somewhere else too; 0 if below ``least``.

        From one place to the next a match only loses its first byte, unless a run ends there.
        """
        reach = np.zeros(self.size, np.int64)
        for places in (self.heads, self.tails):
            np.maximum.at(reach, places, places + self.agree)
        starts, ends = self.whole
        reach[starts] = np.maximum(reach[starts], ends)
        places = np.arange(self.size)
        return np.maximum(np.maximum.accumulate(reach) - places, 0)

    def repeats(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Spans under matches of at least ``length`` bytes, in places of the text with its end symbols."""
        found = self.matching_statistics()
        places = np.arange(self.size)
        covered = np.maximum.accumulate(np.where(found >= length, places + found, 0)) > places
        edges = np.diff(np.concatenate([[0], covered.view(np.int8), [0]]))
        return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _marks(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """All segments of all texts, without their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", CUT_BYTES):
                data, bounds = raw_bytes(piece.column("text"))
                starts, ends, anchors, twice = segments(data, bounds, length, anchor)
                owner = np.searchsorted(bounds, starts, "right") - 1
                hashes = span_hashes(data, starts, ends)
                columns = [piece.column(c).take(pa.array(owner)) for c in (*_KEY, "n")]
                numbers = [pa.array((starts - bounds[owner]).astype(np.int32)), pa.array((ends - starts).astype(np.int32))]
                found = [*columns, *numbers, pa.array(anchors), pa.array(hashes.view(np.int64)), pa.array(twice)]
                yield pa.RecordBatch.from_arrays(found, [*_KEY, "n", "at", "size", *_KIND, "twice"])

    return texts.mapInArrow(run, "a bigint, b bigint, n bigint, at int, size int, anchor bigint, segment bigint, twice boolean")


def _with_bytes(kinds: DataFrame, texts: DataFrame) -> DataFrame:
    """Segments with their bytes, each cut out of the text where it was first seen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, bounds = raw_bytes(piece.column("text"))
                wanted = piece.column("wanted")
                owner = np.repeat(np.arange(len(piece)), wanted.value_lengths().to_numpy())
                at, size, *kept = wanted.flatten().flatten()
                starts = bounds[owner] + at.to_numpy()
                whole = data.tobytes()
                cut = pa.array([whole[s : s + n] for s, n in zip(starts.tolist(), size.to_pylist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*kept, cut], [*_KIND, "n", "large", "text"])

    wanted = F.collect_list(F.struct("place.at", "size", *_KIND, "n", "large")).alias("wanted")
    places = kinds.groupBy(F.col("place.a").alias("a"), F.col("place.b").alias("b")).agg(wanted)
    return texts.select(*_KEY, "text").join(places, _KEY).select("text", "wanted").mapInArrow(run, "anchor bigint, segment bigint, n bigint, large boolean, text binary")


def _indexed(together: DataFrame, length: int) -> DataFrame:
    """Repeats inside segments; segments with one anchor share an index, with few others."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        index = RunIndex(*raw_bytes(rows.column("text").combine_chunks()), rows.column("n").to_numpy() > 1, length)
        starts, ends = index.repeats(length)
        owner = np.searchsorted(index.starts, starts, "right") - 1
        kind = [rows.column(c).take(pa.array(owner)).combine_chunks() for c in _KIND]
        spans = [pa.array((place - index.starts[owner]).astype(np.int32)) for place in (starts, ends)]
        return pa.RecordBatch.from_arrays([*kind, *spans], [*_KIND, "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        waited = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            last = waiting[-1].column("anchor")[-1].as_py() if waiting else None
            sizes = np.diff(raw_bytes(batch.column("text"))[1])
            begin = 0
            for change in [*np.flatnonzero(np.append(last != anchors[:1], anchors[1:] != anchors[:-1])).tolist(), len(anchors)]:
                # All segments before `change` belong to whole groups, unless the batch ends here.
                if change < len(anchors) and waited + sizes[begin:change].sum() >= INDEX_BYTES:
                    yield found(pa.Table.from_batches([*waiting, batch.slice(begin, change - begin)]))
                    waiting, waited, begin = [], 0, change
            waiting.append(batch.slice(begin))
            waited += sizes[begin:].sum()
        if waiting:
            yield found(pa.Table.from_batches(waiting))

    dealt = together.select(*_KIND, "n", "text").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "anchor bigint, segment bigint, start int, end int")


def _repeats(texts: DataFrame, length: int, step: int = 0) -> DataFrame:
    """``a``, ``b``, ``start`` and ``end`` of repeats; spans of one text may touch or overlap.

    ``texts`` has two numbers that name each text, its bytes, and ``n``, how many such texts there are.  Anchors have a
    quarter of the wanted length.  Where too many segments share one, anchors grow, at last to the whole length; then all segments
    with one anchor are equal.
    """
    anchor = length - (3 * length // 4 >> step)
    cut = saved(_marks(texts, length, anchor), "repeats")
    again = cut.groupBy("anchor").agg(F.sum("n").alias("all"), F.bool_or("twice").alias("any")).where("all > 1 OR any").select("anchor")
    marks = saved(cut.join(again, "anchor").drop("twice"), "repeats")
    place = F.min(F.struct(*_KEY, "at")).alias("place")
    kinds = marks.groupBy(*_KIND).agg(F.sum("n").alias("n"), F.max("size").alias("size"), place)
    large = (F.sum("size") > GROUP_BYTES) & F.lit(anchor < length)
    repeated = kinds.join(marks.select(*_KIND, "size").distinct().groupBy("anchor").agg(large.alias("large")).where("large"), "anchor", "left")
    repeated = repeated.withColumn("large", F.coalesce("large", F.lit(False)))
    together = saved(_with_bytes(repeated, texts), "repeats")
    spans = _indexed(together.where("NOT large"), length)
    crowded = together.where("large")
    if crowded.head(1):
        again = _repeats(crowded.select(F.col("anchor").alias("a"), F.col("segment").alias("b"), "text", "n"), length, step + 1)
        spans = spans.unionByName(again.withColumnsRenamed({"a": "anchor", "b": "segment"}))
    spans = saved(spans, "repeats")
    return marks.select(*_KEY, "at", *_KIND).join(spans, _KIND).select(*_KEY, (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))


def remove_repeats(documents: DataFrame, keep: list[str], length: int = 200) -> DataFrame:
    """Takes out every byte under a string of ``length`` bytes that starts anywhere else too, in the same text or another.

    ``documents`` has ``doc_id`` and ``text``.  Returns the columns named in
    ``keep``, ``n_bytes``, ``removed`` (start and end of each removed run, in
    bytes) and ``rest``, the remaining bytes, which may end inside a character.
    All texts are judged as given, so no copy of a repeat stays.  A null text
    counts as empty.  Repeated rows are repeats of each other.  A kept column may
    not have the name of a result.
    """
    if clash := {"n_bytes", "removed", "rest"} & set(keep):
        raise ValueError(f"these columns have names of results: {sorted(clash)}")
    named = documents.select(
        F.xxhash64("doc_id").alias("_a"), F.xxhash64("text").alias("_b"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text"), *keep
    )
    texts = named.select(F.col("_a").alias("a"), F.col("_b").alias("b"), F.col("_text").alias("text"), F.lit(1).cast("bigint").alias("n"))
    spans = _repeats(texts.where(F.length("text") >= length), length)
    listed = spans.groupBy(F.col("a").alias("_a"), F.col("b").alias("_b")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_text"):
                data, bounds = raw_bytes(piece.column("_text"))
                spans = piece.column("_spans")
                owner = np.repeat(np.arange(len(piece)), spans.value_lengths().fill_null(0).to_numpy())
                edges = np.zeros(len(data) + 1, np.int64)
                for column, step in zip(spans.flatten().flatten(), (1, -1), strict=True):
                    np.add.at(edges, bounds[owner] + column.to_numpy(), step)
                gone = np.cumsum(edges[:-1]) > 0
                begins, ends = gone.copy(), gone.copy()
                begins[1:] &= ~gone[:-1]
                ends[:-1] &= ~gone[1:]
                inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
                begins[inner], ends[inner - 1] = gone[inner], gone[inner - 1]
                begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
                home = np.searchsorted(bounds, begins, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array((x - bounds[home]).astype(np.int32)) for x in (begins, ends)], ["start", "end"])
                removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(home, np.arange(len(piece) + 1)).astype(np.int32)), runs)
                left = pa.py_buffer(np.append(0, np.cumsum(~gone))[bounds].astype(np.int64))
                rest = pa.Array.from_buffers(pa.large_binary(), len(piece), [None, left, pa.py_buffer(data[~gone])]).cast(pa.binary())
                sizes = pa.array(np.diff(bounds))
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), sizes, removed, rest], [*keep, "n_bytes", "removed", "rest"])

    kind = {field.name: field.dataType.simpleString() for field in documents.schema.fields}
    schema = "".join(f"`{c}` {kind[c]}, " for c in keep) + "n_bytes bigint, removed array<struct<start: int, end: int>>, rest binary"
    return named.join(listed, ["_a", "_b"], "left").drop("_a", "_b").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, in strings of 200 bytes, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), ["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))
