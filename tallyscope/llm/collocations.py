"""Collocations: phrases whose words stand together more often than their parts would suggest.

Each shard of documents gets two full-text indexes over word numbers, of the
text and of the reversed text.  An interval of rows in one stands for all
occurrences of a phrase, and the matching interval in the other is kept beside
it, so that a phrase can grow by a word on either side: words grow leftwards to
pairs, pairs rightwards to phrases of three.  Counts are summed across shards
after each step, and only phrases that are frequent everywhere grow further,
since no phrase is more frequent than its parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyscope.llm.tables import saved
from tallyscope.llm.text_arrays import LOWER, mixed, pieces, span_hashes, utf8, word_spans
from tallyscope.sources.tables import read_table

#: Bytes that end a piece of text; no phrase crosses them.
ENDS_PIECE = np.array([b in b".,;:!?" or 10 <= b <= 13 for b in range(256)])
#: Words are runs of anything but these, spaces and tabs.
IN_WORD = ~ENDS_PIECE & np.array([b not in (32, 9) for b in range(256)])
#: Text in one shard.
SHARD_BYTES = 2 << 20
#: Text hashed at a time: hashing takes some 30 times the memory of its text.
HASHED_BYTES = 1 << 18
#: Counted phrases handed back at a time.
ROWS_AT_ONCE = 1 << 16
#: Rows of 64 bits in a sieve (8 MB).  Past tens of millions of frequent phrases it lets more through; results stay the same.
SIEVE_ROWS = 1 << 20
_WHOLE = "decimal(38,0)"


class Phrases(NamedTuple):
    """Phrases of one length: their words, where their rows start in both indexes, and how many there are."""

    words: np.ndarray
    rows: np.ndarray
    reversed_rows: np.ndarray
    counts: np.ndarray


class TwoWayIndex:
    """Burrows-Wheeler transforms of a sequence of numbers and of its reverse, for phrases of up to three.

    The sequence holds 0 for a break.  Rows are sorted by three symbols only,
    which is enough to keep the occurrences of such phrases together.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.before = np.append(0, np.cumsum(np.bincount(symbols, minlength=n_symbols)))
        self.bits = n_symbols.bit_length()
        self.last, self.reversed_last = self._transform(symbols), self._transform(symbols[::-1])

    def _transform(self, symbols: np.ndarray) -> np.ndarray:
        """The symbol before each row, rows in order."""
        after = np.concatenate([symbols, np.zeros(2, np.int64)])
        first, second, third = after[:-2], after[1:-1], after[2:]
        if self.bits <= 21:
            order = np.argsort(first << 2 * self.bits | second << self.bits | third)
        else:
            order = np.lexsort((third, second, first))
        return symbols[order - 1]

    def single(self) -> Phrases:
        """All single symbols, the break among them."""
        return Phrases(np.arange(len(self.before) - 1)[:, None], self.before[:-1], self.before[:-1], np.diff(self.before))

    def _grow(self, last: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each phrase's neighbours on one side: (phrase, symbol, count, how many of its neighbours are smaller)."""
        owner = np.repeat(np.arange(len(rows)), counts)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(rows, counts)
        pairs = np.sort(owner << self.bits | last[at])
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, np.int64)
        owner, symbol = pairs[first] >> self.bits, pairs[first] & (1 << self.bits) - 1
        return owner, symbol, np.diff(np.append(first, len(pairs))), first - (np.cumsum(counts) - counts)[owner]

    def leftwards(self, phrases: Phrases) -> Phrases:
        """All phrases with one more word in front; ``phrases`` holds every row of the index, in order."""
        owner, symbol, counts, smaller = self._grow(self.last, phrases.rows, phrases.counts)
        # A backward step: rows that start with the symbol, after those whose rest comes from an earlier phrase.
        order = np.argsort(symbol, kind="stable")
        ahead = np.cumsum(counts[order]) - counts[order]
        starts = np.flatnonzero(np.append(True, np.diff(symbol[order]) != 0)) if len(order) else order
        ahead -= np.repeat(ahead[starts], np.diff(np.append(starts, len(order))))
        rows = np.empty(len(order), np.int64)
        rows[order] = self.before[symbol[order]] + ahead
        grown = Phrases(np.column_stack([symbol, phrases.words[owner]]), rows, phrases.reversed_rows[owner] + smaller, counts)
        return Phrases(*(part[(grown.words > 0).all(axis=1)] for part in grown))

    def rightwards(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Words and counts of all phrases with one more word behind."""
        owner, symbol, counts, _ = self._grow(self.reversed_last, phrases.reversed_rows, phrases.counts)
        real = symbol > 0
        return np.column_stack([phrases.words[owner], symbol])[real], counts[real]


def _joined_hashes(*words: np.ndarray) -> np.ndarray:
    """One hash per phrase from the hashes of its words."""
    value = mixed(words[0])
    for word in words[1:]:
        value = mixed(value + word)
    return value


class Sieve:
    """A bitmap of phrase hashes: it lets all its members pass, and few others."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    @staticmethod
    def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and bit of each hash."""
        return (hashes >> np.uint64(6)).astype(np.int64) % SIEVE_ROWS, np.uint64(1) << (hashes & np.uint64(63))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        row, bit = self.places(hashes)
        return self.bits[row] & bit != 0

    @classmethod
    def of(cls, phrases: DataFrame) -> Sieve:
        """The sieve of ``lang`` and ``phrase``; Spark sets the bits, and at most ``SIEVE_ROWS`` rows come back."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = Words(batch.column("phrase"), batch.column("lang"))
                first = np.searchsorted(words.owner, np.arange(batch.num_rows + 1))
                for size in np.unique(np.diff(first)).tolist():
                    at = first[:-1][np.diff(first) == size]
                    row, bit = cls.places(_joined_hashes(*[words.hashes[at + k] for k in range(size)]))
                    yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(bit.view(np.int64))], ["place", "bit"])

        rows = phrases.select("lang", "phrase").mapInArrow(run, "place bigint, bit bigint").groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
        bits = np.zeros(SIEVE_ROWS, np.uint64)
        bits[rows.column("place").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
        return cls(bits)


class Words:
    """The words of a column of texts: their places, the rows they are in, and hashes that tell languages apart."""

    def __init__(self, texts: pa.Array, languages: pa.Array) -> None:
        data, bounds = utf8(texts)
        self.data = LOWER[data]
        self.starts, self.ends = word_spans(self.data, bounds, IN_WORD)
        self.owner = np.searchsorted(bounds, self.starts, "right") - 1
        coded = languages.dictionary_encode()
        self.names = coded.dictionary
        self.language = coded.indices.to_numpy().astype(np.int64)[self.owner]
        salts = np.array([zlib.crc32(name.encode()) for name in self.names.to_pylist()], np.uint64)
        cuts = np.unique(np.append(np.searchsorted(self.starts, np.arange(0, len(self.data), HASHED_BYTES)), len(self.starts))).tolist()
        hashed = [self._hashed(*part) for part in pairwise(cuts)]
        self.hashes = mixed(np.concatenate([np.zeros(0, np.uint64), *hashed]) + salts[self.language])

    def _hashed(self, first: int, end: int) -> np.ndarray:
        """Hashes of a run of words, from their own stretch of text."""
        start = self.starts[first]
        return span_hashes(self.data[start : self.ends[end - 1]], self.starts[first:end] - start, self.ends[first:end] - start)

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, from 0, and for each number a word that has it."""
        _, first, numbers = np.unique(self.hashes, return_index=True, return_inverse=True)
        return numbers, first

    def spelled(self, words: np.ndarray) -> pa.Array:
        return pa.array([self.data[s:e].tobytes() for s, e in zip(self.starts[words], self.ends[words], strict=True)], pa.binary())

    def breaks(self) -> np.ndarray:
        """Words that begin a piece, the first one left out."""
        ended = np.flatnonzero(ENDS_PIECE[self.data])
        between = np.searchsorted(ended, self.starts[1:]) > np.searchsorted(ended, self.ends[:-1])
        return np.flatnonzero(between | (self.owner[1:] != self.owner[:-1])) + 1


def _table(languages: pa.Array, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([languages, phrases.cast(pa.string()), pa.array(counts.astype(np.int64))], ["lang", "phrase", "found"])


def _count_words(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Counts of single words, and of all words of a language under the empty phrase."""
    words = Words(shard.column("text"), shard.column("lang"))
    numbers, first = words.numbered()
    yield _table(words.names.take(pa.array(words.language[first])), words.spelled(first), np.bincount(numbers, minlength=len(first)))
    yield _table(words.names, pa.array([b""] * len(words.names)), np.bincount(words.language, minlength=len(words.names)))


def _count_phrases(shard: pa.RecordBatch, sieves: list[Sieve]) -> Iterator[pa.RecordBatch]:
    """Counts of phrases one word longer than those of the last sieve; only what passes the sieves grows."""
    words = Words(shard.column("text"), shard.column("lang"))
    numbers, first = words.numbered()
    frequent = sieves[0].passes(_joined_hashes(words.hashes[first]))
    renumbered = np.where(frequent, np.cumsum(frequent), 0)
    first = first[frequent]
    index = TwoWayIndex(np.append(np.insert(renumbered[numbers], words.breaks(), 0), 0), len(first) + 1)
    pairs = index.leftwards(index.single())
    found, counts = pairs.words, pairs.counts
    hashes = words.hashes[first]
    if len(sieves) > 1:
        passed = sieves[1].passes(_joined_hashes(*hashes[found.T - 1]))
        found, counts = index.rightwards(Phrases(*(part[passed] for part in pairs)))
        passed = sieves[1].passes(_joined_hashes(*hashes[found[:, 1:].T - 1]))
        found, counts = found[passed], counts[passed]
    vocabulary = words.spelled(first)
    phrases = pc.binary_join_element_wise(*[vocabulary.take(pa.array(column - 1)) for column in found.T], b" ")
    yield _table(words.names.take(pa.array(words.language[first][found[:, 0] - 1])), phrases, counts)


def phrase_counts(documents: DataFrame, least: int = 10) -> DataFrame:
    """``lang``, ``phrase``, ``found`` and ``n_words`` of all phrases of up to three words found at least so often in a language.

    ``documents`` has the columns ``lang`` and ``text``; others are ignored.  A
    null language counts as ``und``, a null text as empty.  Repeated rows count
    each time.  The empty phrase, with 0 words, is found once for every word.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.length("text") > 0)
    session = documents.sparkSession
    levels: list[DataFrame] = []
    shared: list = []
    for n_words in (1, 2, 3):

        def run(batches: Iterator[pa.RecordBatch], sieves: tuple = tuple(shared)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in pieces(batch, "text", SHARD_BYTES):
                    for found in _count_phrases(shard, [Sieve(s.value) for s in sieves]) if sieves else _count_words(shard):
                        yield from (found.slice(at, ROWS_AT_ONCE) for at in range(0, found.num_rows, ROWS_AT_ONCE))

        counted = texts.mapInArrow(run, "lang string, phrase string, found bigint").groupBy("lang", "phrase").agg(F.sum("found").alias("found"))
        kept = counted.where((F.col("found") >= least) | (F.col("phrase") == ""))
        size = F.when(F.col("phrase") == "", 0).otherwise(n_words)
        levels.append(saved(kept.withColumn("n_words", size), "collocations"))
        if n_words < 3:
            shared.append(session.sparkContext.broadcast(Sieve.of(levels[-1].where("n_words > 0")).bits))
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def _score(a: Column, left: Column, right: Column) -> Column:
    """``1000000 * a * a / (left * right)`` rounded down; exact."""
    above = (F.lit(1_000_000).cast(_WHOLE) * (a.cast(_WHOLE) * a.cast(_WHOLE)).cast(_WHOLE)).cast(_WHOLE)
    below = (left.cast(_WHOLE) * right.cast(_WHOLE)).cast(_WHOLE)
    return ((above - above % below).cast(_WHOLE) / below).cast("bigint")


def collocations(documents: DataFrame, least: int = 10, covered: int = 50, first: int = 2000) -> DataFrame:
    """The ``first`` best-scored phrases of two or three words per language.

    Phrases occur at least ``least`` times.  Cutting one in two compares it with
    its parts: score = 1000000 a^2 / (l r), of which the lowest over all cuts
    counts.  A pair goes if some phrase of three holds it and is found at least
    ``covered`` per cent as often.  Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.  Ties in score
    go to the more frequent phrase, then to the first in byte order.
    """
    counts = phrase_counts(documents, least)
    words = F.split("phrase", " ", -1)
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("n_words") - 1),
        lambda k: F.struct(
            k.alias("k"),
            F.array_join(F.slice(words, F.lit(1), k), " ").alias("head"),
            F.array_join(F.slice(words, k + 1, F.col("n_words") - k), " ").alias("tail"),
        ),
    )
    candidates = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("found").alias("a"), F.inline(cuts))
    part = counts.where("n_words BETWEEN 1 AND 2")
    heads = part.select("lang", F.col("phrase").alias("head"), F.col("found").alias("l"))
    tails = part.select("lang", F.col("phrase").alias("tail"), F.col("found").alias("r"))
    scored = candidates.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    threes = counts.where("n_words = 3")
    ends = F.array(F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " "))
    holding = threes.select("lang", F.explode(ends).alias("phrase"), "found").groupBy("lang", "phrase").agg(F.max("found").alias("held"))
    kept = lowest.join(holding, ["lang", "phrase"], "left").where(
        (F.col("n_words") == 3) | F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * covered)
    )
    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    # The best of each part of a language, then the best of those: no task ranks a whole language.
    dealt = kept.withColumn("_part", F.pmod(F.hash("phrase"), F.lit(64)))
    for keys in (["lang", "_part"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= first)
    totals = counts.where("n_words = 0").select("lang", F.col("found").alias("n"))
    return dealt.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
