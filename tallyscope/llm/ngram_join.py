"""Similarity join of documents on their word n-grams.

A document is the set of its distinct runs of ``words`` consecutive words.
Two documents link when their sets have a Jaccard similarity of at least
``percent`` per cent.  The join is exact and runs in three steps:

1. Narrowing.  The range of hashes is cut into more parts than linked sets can
   have differences, so linked sets are equal within a part.  Sets meet on equal
   parts of several shingles each; a phrase in common does not bring them together.
2. Families.  Sets that meet compare small sketches, which never show more
   differences than there are.  Those that may link form families; a large
   family is dealt out in blocks, so that no task holds more than two blocks.
3. T-occurrence search.  Each block has an inverted index.  A document's short
   lists are merged through a heap, its long lists are only probed for the
   documents that the merge brings up often enough (DivideSkip).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from math import ceil, exp, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyscope.llm.tables import components, saved
from tallyscope.llm.text_arrays import LOWER, mixed, pieces, span_hashes, utf8, word_spans
from tallyscope.sources.tables import read_table

#: Words are runs of anything but ASCII white space.
IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

#: Shingles in one block of a family; a search task holds two blocks.
BLOCK_SHINGLES = 1_000_000
#: Sets in one block, so that a family of many short texts is dealt out too.
BLOCK_SETS = 2000
#: The sketch of a large set takes up to one 16th of the room that its shingles take.
SKETCHED = 16
#: Rows of 64 bits in the bitmap that thins out texts before a join (4 MB in all).
BITMAP_ROWS = 1 << 18


def shingle_sets(texts: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """For each row of the column ``text``, the sorted hashes of its distinct shingles.

    A text of fewer words is one shingle; one without words has none.
    """
    for piece in pieces(texts, "text"):
        data, bounds = utf8(piece.column("text"))
        data = LOWER[data]
        starts, ends = word_spans(data, bounds, IN_WORD)
        hashes = span_hashes(data, starts, ends)
        runs = hashes[: max(0, len(hashes) - words + 1)]
        for k in range(1, words):
            runs = mixed(runs) + hashes[k : k + len(runs)]
        runs = mixed(runs).view(np.int64)
        cuts = np.searchsorted(starts, bounds)
        for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if end - first >= words:
                yield np.unique(runs[first : end - words + 1])
            elif end > first:
                whole = np.zeros(1, np.uint64)
                for value in hashes[first:end]:
                    whole = mixed(whole) + value
                yield mixed(whole + np.uint64(end - first)).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _set_id(shingles: np.ndarray) -> int | None:
    """One number for a set: equal sets have equal numbers (64 bits); None for the empty set."""
    if not len(shingles):
        return None
    total = mixed(shingles.view(np.uint64)).sum(keepdims=True) + np.uint64(len(shingles))
    return int(mixed(total).view(np.int64)[0])


def _as_lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))


@lru_cache(maxsize=4096)
def _cuts(size: int, percent: int) -> tuple[tuple[int, int, np.ndarray], ...]:
    """How sets of this size are cut into parts: for each way, its number, the empty parts it allows for and the cuts.

    Sizes fall into bands, so that linked sets lie in one band or in two
    neighbouring ones.  Every two neighbouring bands have a way of their own,
    with one part more than linked sets from them can have differences, and
    some more for parts that hold no shingle.
    """
    bounds = [0, 1]
    while bounds[-1] <= size:
        bounds.append(100 * bounds[-1] // percent + 1)
    band = len(bounds) - 2
    bounds.append(100 * bounds[-1] // percent + 1)
    ways = []
    for way in (band - 1, band):
        differences = (bounds[way + 1] + bounds[way + 2] - 2) * (100 - percent) // (100 + percent)
        if differences > 0:
            empty = (differences + 1) * exp(-bounds[way] / (differences + 1))
            allowed = ceil(empty + 4 * sqrt(empty))
            parts = differences + 1 + allowed
            ways.append((way, allowed, np.array([(k << 64) // parts - (1 << 63) for k in range(1, parts)], np.int64)))
    return tuple(ways)


def marks(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a sorted set; two different sets that link have one in common.

    A set with more empty parts than allowed for may equal a linked one in
    those only.  It adds its first shingles, of which linked sets share one.
    """
    found = [np.zeros(0, np.int64)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles.view(np.uint64)), dtype=np.uint64)])
    sparse = False
    for way, allowed, cuts in _cuts(len(shingles), percent):
        ends = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
        filled = np.flatnonzero(np.diff(ends))
        sparse |= len(ends) - 1 - len(filled) > allowed
        place = mixed(filled.astype(np.uint64) + np.uint64(way << 32))
        found.append(mixed(sums[ends[filled + 1]] - sums[ends[filled]] + place).view(np.int64))
    if sparse:
        found.append(shingles[: len(shingles) + percent * -len(shingles) // 100 + 1])
    return np.concatenate(found)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The size of a set, then a bitmap of 2 to 4 bits a shingle in which each shingle flips one bit.

    Two bitmaps differ in no more bits than their sets have differences.  The
    two halves of a bitmap, one flipped by the other, are the bitmap of half the length.
    """
    bits = 64 << max(0, (len(shingles) - 1) // 32).bit_length()
    odd = np.bincount(shingles & (bits - 1), minlength=bits) & 1
    return np.concatenate([[len(shingles)], np.packbits(odd.astype(bool)).view(np.int64)])


def _with_sets(documents: DataFrame, keys: str, words: int, percent: int | None = None, sketches: bool = False) -> DataFrame:
    """Adds ``set_id``, ``n_shingles`` and ``shingles`` to the key columns of documents (with ``text``).

    With ``percent``, the set's ``marks`` take the place of ``shingles``; with ``sketches``, its ``sketch`` does.
    """
    names = [c for c in documents.columns if c != "text"]
    content = "sketch" if sketches else "shingles" if percent is None else "marks"
    added = ["set_id", "n_shingles", content]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = list(shingle_sets(piece, words))
                columns = [piece.column(name) for name in names]
                columns += [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
                columns.append(_as_lists([sketch(s) if sketches else s if percent is None else marks(s, percent) for s in sets]))
                yield pa.RecordBatch.from_arrays(columns, [*names, *added])

    return documents.mapInArrow(run, f"{keys}, set_id bigint, n_shingles bigint, {content} array<bigint>")


def _meeting_points(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of set ids: for each mark of a, b is the smallest set that holds it.

    Two sets that may link have such a b in common, or one of them is the other's.
    Marks take more room than anything else here, so they are shuffled once and never stored.
    """
    held = sets.select("set_id", F.explode("marks").alias("mark"))
    met = held.withColumn("hub", F.min("set_id").over(Window.partitionBy("mark")))
    return met.where("set_id <> hub").selectExpr("set_id AS a", "hub AS b").distinct()


def alike(queries: list[np.ndarray], others: list[np.ndarray], percent: int, group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of sketches that connect all sets which may link; arguments and results are those of ``search``."""
    inside = group[len(queries) :]
    shortest = min(len(s) for s in (*queries, *others)) - 1

    def folded(sketches: list[np.ndarray]) -> np.ndarray:
        return np.array([np.bitwise_xor.reduce(s[1:].reshape(-1, shortest), axis=0) for s in sketches]).view(np.uint64)

    sizes, bitmaps = np.array([s[0] for s in others]), folded(others)
    for at, (query, bitmap) in enumerate(zip(queries, folded(queries), strict=True)):
        apart = np.bitwise_count(bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
        possible = np.flatnonzero((inside != group[at]) & ((100 + percent) * apart <= (100 - percent) * (sizes + query[0])))
        for other in possible.tolist():
            if inside[other] != group[at]:
                group[group == inside[other]] = group[at]
                yield at, other


def search(queries: list[np.ndarray], indexed: list[np.ndarray], percent: int, group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between sets of shingles found through an inverted index over ``indexed``.

    Yields positions (in ``queries``, in ``indexed``).  ``group`` numbers a group
    for each set of queries and then of indexed sets; pairs of one group are
    passed over, and each link found makes its groups one, so that the links
    found connect all that similarity connects.
    """
    inside = group[len(queries) :]
    sizes = np.array([len(s) for s in indexed])
    tokens, owners = np.concatenate(indexed), np.repeat(np.arange(len(indexed)), sizes)
    order = np.lexsort((owners, tokens))
    tokens, owners = tokens[order], owners[order]
    vocabulary, starts, lengths = np.unique(tokens, return_index=True, return_counts=True)
    cells = np.repeat(np.arange(len(vocabulary)), lengths) * len(indexed) + owners
    for at, query in enumerate(queries):
        least = -(-percent * len(query) // 100)
        lists = np.minimum(np.searchsorted(vocabulary, query), len(vocabulary) - 1)
        lists = lists[vocabulary[lists] == query]
        if len(lists) < least:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        n_long = min(least - 1, int(least / (0.001 * log2(lengths[lists[-1]] + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        possible = (inside != group[at]) & (100 * sizes >= percent * len(query)) & (percent * sizes <= 100 * len(query))
        held = [owners[s : s + n] for s, n in zip(starts[short].tolist(), lengths[short].tolist(), strict=True)]
        merged = groupby(heapq.merge(*[postings[possible[postings]].tolist() for postings in held]))
        seen = [(candidate, n) for candidate, n in ((c, sum(1 for _ in run)) for c, run in merged) if n >= least - n_long]
        if not seen:
            continue
        candidates, overlaps = np.array(seen).T
        probes = candidates[:, None] + long * len(indexed)
        overlaps = overlaps + (cells[np.minimum(np.searchsorted(cells, probes), len(cells) - 1)] == probes).sum(axis=1)
        for candidate in candidates[100 * overlaps >= percent * (len(query) + sizes[candidates] - overlaps)].tolist():
            if inside[candidate] != group[at]:
                group[group == inside[candidate]] = group[at]
                yield at, candidate


def _search_block(find: Callable[..., Iterator[tuple[int, int]]], content: str, percent: int):
    """A function for applyInArrow: the pairs that ``find`` sees between the sets on the left of a block pair and those on the right."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids = rows.column("set_id").to_numpy()
        lists = rows.column(content).chunk(0)
        bounds = lists.offsets.to_numpy()
        bounds, values = bounds - bounds[0], lists.flatten().to_numpy()
        _, rest = np.unique(ids, return_index=True)
        left, right = (rest[rows.column(side).to_numpy()[rest]].tolist() for side in ("on_left", "on_right"))
        place = {at: k for k, at in enumerate(left)}
        group = np.array([*range(len(left)), *(place.get(at, len(left) + k) for k, at in enumerate(right))])
        sets = [[values[bounds[at] : bounds[at + 1]] for at in side] for side in (left, right)]
        found = list(find(*sets, percent, group)) if left and right else []
        return pa.table({"a": pa.array([ids[left[i]] for i, _ in found], pa.int64()), "b": pa.array([ids[right[j]] for _, j in found], pa.int64())})

    return run


def _dealt(members: DataFrame, block_shingles: int) -> DataFrame:
    """Adds to the members of each ``family`` its number of ``blocks`` and the ``block`` that each set falls in."""
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(F.sum("n_shingles") / block_shingles, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    return members.join(blocks, "family").withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) AS int)"))


def _found_in_blocks(dealt: DataFrame, find: Callable[..., Iterator[tuple[int, int]]], content: str, percent: int) -> DataFrame:
    """Pairs (a, b) of set ids that ``find`` sees in the column ``content``, every two blocks of a family side by side."""
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("family", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "set_id", content)
        .selectExpr("family", "left", "right", "block = left AS on_left", "block = right AS on_right", "set_id", content)
        .groupBy("family", "left", "right")
        .applyInArrow(_search_block(find, content, percent), "a bigint, b bigint")
    )


def _texts_of(keyed: DataFrame, members: DataFrame) -> DataFrame:
    """The members, with the texts that belong to their ``row_key``.

    A bitmap of fixed size, broadcast, first drops nearly all other texts where
    they are read, so that few are shuffled for the join itself.  Members grow with
    the corpus, so that join is a sort-merge join at every size.
    """
    row = F.pmod("row_key", F.lit(BITMAP_ROWS)).alias("row")
    bit = F.expr(f"shiftleft(1L, cast(pmod(row_key div {BITMAP_ROWS}, 64) AS int))")
    bitmap = members.select(row, bit.alias("bit")).groupBy("row").agg(F.bit_or("bit").alias("bits"))
    likely = keyed.withColumn("row", row).join(F.broadcast(bitmap), "row").where(F.col("bits").bitwiseAND(bit) != 0)
    return likely.select("row_key", "text").join(members.hint("merge"), "row_key")


def _classified(documents: DataFrame, words: int, percent: int, block_shingles: int) -> tuple[DataFrame, DataFrame]:
    """Every row of documents with its set (``doc_id``, ``row_key``, ``set_id``, ``n_shingles``), and the ``root`` of each set's class."""
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sets = saved(_with_sets(keyed, "doc_id bigint, row_key bigint", words, sketches=True), "ngram-sets")
    marked = _with_sets(keyed.select("row_key", "text"), "row_key bigint", words, percent)
    met = saved(_meeting_points(marked.where("set_id IS NOT NULL")), "ngram-met")
    around = met.selectExpr("a AS set_id", "b AS family").unionAll(met.selectExpr("b AS set_id", "b AS family").distinct())
    sketched = sets.join(around, "set_id", "left_semi").dropDuplicates(["set_id"]).select("set_id", "n_shingles", "sketch")
    around = saved(around.join(sketched, "set_id"), "ngram-sketches")
    families = components(_found_in_blocks(_dealt(around, SKETCHED * block_shingles), alike, "sketch", percent), "ngram-families")

    members = (
        sets.groupBy("set_id", "n_shingles").agg(F.min("row_key").alias("row_key"))
        .join(families.withColumnsRenamed({"node": "set_id", "root": "family"}), "set_id")
    )
    placed = _dealt(saved(members, "ngram-members"), block_shingles).select("row_key", "family", "blocks", "block")
    with_shingles = _with_sets(_texts_of(keyed, placed), "row_key bigint, family bigint, blocks int, block int", words)
    links = _found_in_blocks(with_shingles, search, "shingles", percent)
    joined = components(links, "ngram-links").withColumnsRenamed({"node": "set_id"})
    classes = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("own")).join(joined, "set_id", "left")
    return sets, saved(classes.withColumn("root", F.coalesce("root", "set_id")), "ngram-classes")


def similarity_classes(documents: DataFrame, words: int = 3, percent: int = 90, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Classes of documents that similarity links connect.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns per row
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest doc_id it can reach over links, itself included.  A null or
    wordless text links with nothing.  Rows that repeat stay and fall in one
    class; a null doc_id names a class only if it has no other.
    """
    sets, classes = _classified(documents, words, percent, block_shingles)
    lowest = classes.groupBy("root").agg(F.min("own").alias("component_id"))
    named = saved(classes.join(lowest, "root").select("set_id", "component_id"), "ngram-names")
    return sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_class(documents: DataFrame, words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """The documents, all columns, without those that a similar one stands for.

    Of every class the row with the smallest doc_id stays.  Texts without words
    are all kept; rows with equal doc_id and text count once.
    """
    sets, classes = _classified(documents, words, percent, block_shingles)
    rows = sets.join(classes.select("set_id", "root"), "set_id", "left")
    kept = rows.groupBy("root", F.when(F.col("root").isNull(), F.col("row_key")).alias("alone")).agg(F.min(F.struct("doc_id", "row_key")).alias("kept"))
    kept = saved(kept.select(F.col("kept.row_key").alias("_row_key")), "ngram-kept")
    keyed = documents.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-equal documents: three-word shingles, similarity of 90 % or more."""
    return similarity_classes(read_table(spark, data_dir, "documents"))
