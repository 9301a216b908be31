"""Benchmark passages found through the index, against a plain comparison of words; all texts are invented."""

import random
import re

import numpy as np

from tallyscope.llm.decontamination import FullTextIndex, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text, items, window=10):
    words = [m for m in WORD.finditer(lowered(text))]
    plain, hit, found = [m[0] for m in words], set(), set()
    for name, item in items:
        phrase = WORD.findall(lowered(item))
        size = min(window, len(phrase))
        for at in range(len(phrase) - size + 1 if size else 0):
            for k in range(len(plain) - size + 1):
                if plain[k : k + size] == phrase[at : at + size]:
                    hit.update(range(k, k + size))
                    found.add(str(name) if name is not None else "")
    return len(plain), sorted(hit), sorted(found)


def test_matches_a_plain_search(spark):
    draw = random.Random(2)
    vocabulary = ["the", "of", "ünd", "B2", "x", "déjà", "a", "on"]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    items = [(k, text(draw.choice([12, 25, 10]))) for k in range(12)] + [(12, "two Words"), (13, None), (14, " -- "), (None, text(11)), (1, text(14))]
    rows = []
    for k in range(60):
        passage = draw.choice([i for _, i in items if i])
        rows.append((k, f"{text(30)}, {passage.upper() if k % 2 else passage}! {text(9)}" if k % 3 else text(k)))
    rows += [(60, None), (61, ""), (62, "...two words..."), (62, "...two words..."), (63, "two"), (64, "words")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_bytes in (1 << 20, 60):
        found = find_benchmark_text(documents, benchmark, ["doc_id", "hits"], block_bytes=block_bytes).collect()
        assert len(found) == len(rows)
        for row, (doc_id, text_) in zip(sorted(found, key=lambda r: r.doc_id), rows, strict=True):
            n_words, hit, names = expected(text_, items)
            assert (row.doc_id, row.n_words, row["items"]) == (doc_id, n_words, names)
            assert [w for s in row.spans for w in range(s.first, s.last)] == hit
            for s in row.spans:
                assert WORD.findall(lowered(text_[s.start : s.end])) == WORD.findall(lowered(text_))[s.first : s.last]


def test_one_block_at_a_time(spark):
    documents = spark.createDataFrame([(1, "one two three four")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "one two"), (2, "three four"), (3, "five")], "item_id bigint, text string")
    found = find_benchmark_text(documents, benchmark, ["doc_id"], block_bytes=1)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [row["items"] for row in found.collect()] == [["1", "2"]]


def test_no_documents_or_no_benchmark(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert [(r.n_words, r.spans) for r in find_benchmark_text(documents, benchmark, ["doc_id"]).collect()] == [(2, [])]
    assert find_benchmark_text(documents.limit(0), benchmark, ["doc_id"]).collect() == []


def test_index_finds_every_place():
    text = np.random.default_rng(1).integers(0, 4, 500)
    index = FullTextIndex(text, 4)
    phrases = np.array([[1, 2, 0], [3, 3, 1], [2, 0, 0], [1, 1, 1]])
    lengths = np.array([2, 3, 1, 3])
    for phrase, size, first, last in zip(phrases, lengths, *index.rows(phrases, lengths), strict=True):
        places = [k for k in range(len(text) - size + 1) if (text[k : k + size] == phrase[:size]).all()]
        assert sorted(index.locate(np.arange(first, last)).tolist()) == places
