"""Collocations against plain counting."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyscope.llm.collocations import SHARD_BYTES, TwoWayIndex, Words, collocations, phrase_counts


def counted(rows):
    found = Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(4):
                for at in range(len(words) - max(size, 1) + 1):
                    found[lang or "und", " ".join(words[at : at + size]), size] += 1
    return found


def expected(rows, least, covered, first):
    found = counted(rows)
    best = {}
    for (lang, phrase, size), a in found.items():
        if size < 2 or a < least:
            continue
        words = phrase.split(" ")
        cuts = []
        for k in range(1, size):
            left, right = found[lang, " ".join(words[:k]), k], found[lang, " ".join(words[k:]), size - k]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        longer = [n for (other, text, m), n in found.items() if other == lang and m == 3 > size and n >= least and f" {phrase} " in f" {text} "]
        if not any(100 * n >= covered * a for n in longer):
            score, _, left, right = min(cuts)
            best.setdefault(lang, []).append((-score, -a, phrase.encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, found[lang, "", 0], -s) for lang, rows in best.items() for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:first], 1)}


def invented(seed, n):
    """Made-up texts over few words, so that phrases repeat, with odd separators between them."""
    draw = np.random.default_rng(seed)
    words, gaps = ["New", "york", "city", "Été", "of", "a b", "日本", "x"], [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "?! "]
    return [(str(draw.choice(["en", "fr"])), "".join(str(draw.choice(words)) + str(draw.choice(gaps)) for _ in range(draw.integers(0, 60)))) for _ in range(n)]


def test_counts_and_collocations(spark):
    rows = [*invented(1, 80), (None, "a b a b a b"), ("en", None), ("en", ""), ("en", " ,. "), ("fr", "new york"), ("fr", "new york")]
    documents = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("kept out")).repartition(3)
    for least in (1, 4):
        found = {(r.lang, r.phrase, r.n_words): r.found for r in phrase_counts(documents, least).collect()}
        assert found == {k: v for k, v in counted(rows).items() if v >= least or v and k[2] == 0}
    for least, covered, first in ((3, 50, 2000), (2, 30, 5)):
        got = {tuple(r) for r in collocations(documents, least, covered, first).collect()}
        assert got == expected(rows, least, covered, first)


def test_words_of_a_full_shard_take_little_memory():
    text = "made-up words, again. " * (SHARD_BYTES // 22)
    tracemalloc.start()
    words = Words(pa.array([text]), pa.array(["en"]))
    breaks = words.breaks()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(words.hashes)) == 3
    assert len(breaks) == 2 * (SHARD_BYTES // 22) - 1
    assert peak < 30 * SHARD_BYTES


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_intervals_of_both_directions_agree():
    symbols = np.append(np.random.default_rng(3).integers(0, 5, 300), 0)
    index = TwoWayIndex(symbols, 5)
    pairs = index.leftwards(index.single())
    words, counts = index.rightwards(pairs)
    plain = Counter(tuple(symbols[k : k + 3].tolist()) for k in range(len(symbols) - 2))
    assert {tuple(w): c for w, c in zip(words.tolist(), counts.tolist(), strict=True)} == {k: v for k, v in plain.items() if 0 not in k}
    keys = [*range(len(symbols))]
    rows = sorted(keys, key=lambda k: tuple(np.append(symbols, [0, 0])[k : k + 3]))
    for (a, b), row, count in zip(pairs.words.tolist(), pairs.rows.tolist(), pairs.counts.tolist(), strict=True):
        assert all(symbols[k] == a and symbols[k + 1] == b for k in rows[row : row + count])
