"""Spelling variants: rare words one letter away from a common one, found with bit-sliced position indexes.

The vocabulary is dealt into groups such that any two words one edit apart
share a group: an edit leaves the first half of a word or the rest of it
intact.  In a group, one bitset per position and letter tells which words have
that letter there.  A word is looked up letter by letter: bitsets of the words
that match so far without an edit, and with one, move along together, shifted
by a position once a letter has been inserted or deleted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.tables import saved
from tallyscope.llm.text_arrays import LOWER, pieces, span_hashes, utf8, word_spans

_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
#: First UTF-8 byte of U+00C0 to U+00FF.
ACCENTED = 0xC3
#: Words of a group that one index holds; larger groups are split among several.
INDEX_WORDS = 4096


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of runs of A-Z, a-z and U+00C0 to U+00FF."""
    inside = _LETTER[data] | (data == ACCENTED)
    inside[1:] |= data[:-1] == ACCENTED
    return word_spans(inside.view(np.uint8), bounds, np.array([False, True]))


def word_counts(documents: DataFrame, letters: int = 5) -> DataFrame:
    """``word`` and ``n``: how often each word of at least so many letters occurs, A-Z in lower case.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF in the column ``text``;
    other columns are ignored.  A null text has no words.  Repeated rows count
    each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, bounds = utf8(piece.column("text"))
                data = LOWER[data]
                starts, ends = letter_runs(data, bounds)
                accents = np.append(0, np.cumsum(data == ACCENTED))
                long_enough = ends - starts - accents[ends] + accents[starts] >= letters
                starts, ends = starts[long_enough], ends[long_enough]
                _, first, counts = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                words = [data[s:e].tobytes().decode() for s, e in zip(starts[first], ends[first], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _in_groups(words: DataFrame, job: str) -> DataFrame:
    """Each word once for every group and index that it is looked up in.

    A group is named by ``shorter``, the length of the shorter word of a pair,
    and by the half of it that both share, at the front or at the back.
    ``indexed`` tells whether the word itself is in that index.
    """
    length = F.char_length("word")

    def halves(shorter):
        front = F.floor(shorter / 2).cast("int")
        back = (shorter - front).cast("int")
        return [
            F.struct(shorter.alias("shorter"), F.lit(True).alias("front"), F.substring("word", F.lit(1), front).alias("half")),
            F.struct(shorter.alias("shorter"), F.lit(False).alias("front"), F.substring("word", length - back + 1, back).alias("half")),
        ]

    group = ["shorter", "front", "half"]
    keyed = saved(words.select("word", "n", F.inline(F.array(*halves(length), *halves(length - 1)))), job)
    sizes = keyed.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
    indexes = F.ceil(F.col("size") / INDEX_WORDS).cast("int")
    own = F.pmod(F.hash("word"), indexes)
    dealt = keyed.join(sizes, group).select(*group, "word", "n", own.alias("own"), F.explode(F.sequence(F.lit(0), indexes - 1)).alias("index"))
    return dealt.withColumn("indexed", F.col("own") == F.col("index")).drop("own")


class PositionIndex:
    """One bitset per position and letter over a list of words, and one per length."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.having: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for k, word in enumerate(words):
            self.of_length[len(word)] |= 1 << k
            for place in enumerate(word):
                self.having[place] |= 1 << k

    def one_edit_away(self, word: str) -> tuple[int, int, int]:
        """Bitsets of the words made by replacing, deleting and inserting one letter."""
        having = self.having.get
        same, replaced, deleted, inserted = (1 << len(self.words)) - 1, 0, 0, 0
        for at, letter in enumerate(word):
            here = having((at, letter), 0)
            deleted = deleted & having((at - 1, letter), 0) | same
            inserted = (inserted | same) & having((at + 1, letter), 0)
            replaced = replaced & here | same & ~here
            same &= here
        length = self.of_length.get
        return replaced & length(len(word), 0), deleted & length(len(word) - 1, 0), (inserted | same) & length(len(word) + 1, 0)


def _near_in_group(shorter: int, front: bool, rows: list[tuple[str, int, bool]]) -> Iterator[tuple[str, int, int, str]]:
    """For each word with near words in the index: how many, and the count and spelling of the best."""
    listed = [(word, n) for word, n, indexed in rows if indexed]
    index = PositionIndex([word for word, _ in listed])
    half = shorter // 2
    for word, _, _ in rows:
        replaced, deleted, inserted = index.one_edit_away(word)
        # Pairs are taken where the group's length is that of their shorter word.
        found = replaced | inserted if len(word) == shorter else deleted
        near = []
        while found:
            lowest = found & -found
            other, n = listed[lowest.bit_length() - 1]
            # Pairs that share both halves meet in two groups; the one by the front counts.
            if front or other[:half] != word[:half]:
                near.append((-n, other))
            found ^= lowest
        if near:
            yield word, len(near), -min(near)[0], min(near)[1]


def _near_words(words: DataFrame, job: str) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n``, ``near``) for words with a near word."""
    group = ["shorter", "front", "half", "index"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(found: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "n", "near"])

        key, rows, found = None, [], []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*group, "word", "n", "indexed")]
            for *new, word, n, indexed in zip(*columns, strict=True):
                if new != key:
                    if rows:
                        found += _near_in_group(key[0], key[1], rows)
                    key, rows = new, []
                rows.append((word, n, indexed))
            if found:
                yield answer(found)
                found = []
        if rows and (found := list(_near_in_group(key[0], key[1], rows))):
            yield answer(found)

    together = _in_groups(words, job).repartition(*group).sortWithinPartitions(*group)
    near = together.mapInArrow(run, "word string, n_near bigint, n bigint, near string")
    best = F.min(F.struct((-F.col("n")).alias("less"), "near"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _followed(forms: DataFrame, job: str) -> DataFrame:
    """``word`` and ``root``, where a chain of forms ends; each pass doubles the steps taken."""
    reach = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reach = saved(reach.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), job)
        if not reach.where("moved").head(1):
            return reach.drop("moved")
        reach = reach.drop("moved")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Groups the words of a vocabulary (``word``, ``n``) by the common word that they seem to stand for.

    Two words are near if one inserted, deleted or replaced letter tells them
    apart.  A word's ``form`` is its most frequent near word, ties to the first
    in code-point order, provided that it is at least ``times`` as frequent, else
    null.  ``root`` is where following forms from the word ends.  ``n_near``
    counts near words, ``form_n`` is the form's count.  Words must be distinct
    and not null; other columns are ignored.
    """
    job = "spelling"
    words = saved(words.select("word", "n"), job)
    close = F.when(-F.col("best.less") >= F.col("n") * times, F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    formed = saved(words.join(_near_words(words, job), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), close.alias("close")), job)
    roots = _followed(formed.where("close IS NOT NULL").select("word", "close.form"), job)
    return formed.join(roots, "word", "left").select("word", "close.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "close.form_n")
