"""Spelling variants against comparing every pair of words."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyscope.llm import spelling
from tallyscope.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        if near and -min(near)[0] >= 2 * n:
            forms[word] = min(near)[1]
        rows[word] = n, len(near)
    found = set()
    for word, (n, n_near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n, n_near, counts.get(forms.get(word))))
    return found


def test_variants_of_invented_words(spark, monkeypatch):
    draw = np.random.default_rng(5)
    words = {"".join(draw.choice(list("abé"), draw.integers(5, 9))) for _ in range(400)} | {"aaaaa", "aaaaaa", "aaaaaaa", "ÿbbbbb"}
    counts = {word: int(draw.choice([3, 4, 6, 12, 30, 100])) for word in sorted(words)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n bigint").withColumn("form", F.lit("clash"))
    assert {tuple(r) for r in spelling_variants(frame).collect()} == expected(counts)
    # A group split among several indexes gives the same.
    monkeypatch.setattr(spelling, "INDEX_WORDS", 7)
    assert {tuple(r) for r in spelling_variants(frame).collect()} == expected(counts)


def test_words_are_runs_of_letters(spark):
    texts = ["Été, ÉTÉS étés-HOUSE house2house", None, "", "x" * 70000 + " naïve×naïve", "house Straße łódźmiasto", "house"]
    found = {r.word: r.n for r in word_counts(spark.createDataFrame([(t,) for t in texts], "text string"), 4).collect()}
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert found == {w: n for w, n in Counter(w for t in lowered for w in re.findall("[a-zA-ZÀ-ÿ]+", t)).items() if len(w) >= 4}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []
