"""Removal of repeats against sliding a window over every text."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyscope.llm import repeats
from tallyscope.llm.repeats import RunIndex, remove_repeats, segments


def plainly(texts, length):
    """What is left of each text, and the removed runs."""
    texts = [(t or "").encode() for t in texts]
    found = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    results = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if found[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(text) + 1) if (i < len(text) and gone[i]) != (i > 0 and gone[i - 1])]
        results.append((bytes(b for b, g in zip(text, gone, strict=True) if not g), list(zip(edges[::2], edges[1::2], strict=True))))
    return results


def invented(seed):
    """Made-up texts with shared passages, runs of one letter, exact and near copies, and one line in many of them."""
    draw = random.Random(seed)

    def words(n):
        return "".join(draw.choices("abcdé 日", k=n))

    shared = [words(draw.randrange(5, 60)) for _ in range(6)]
    texts = ["".join(draw.choice([words(draw.randrange(30)), draw.choice(shared)]) for _ in range(draw.randrange(8))) for _ in range(60)]
    line = words(24)
    texts += [words(20) + line + words(20) for _ in range(30)]
    return [*texts, *texts[:9], texts[3][:-1] + "!", "x" * 90, "ab" * 45, "x" * 21, "", None, None, "日" * 30]


@pytest.mark.parametrize("group_bytes", [1 << 20, 200])
def test_equals_a_sliding_window(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    texts = invented(5)
    rows = [(None if k == 4 else k % 50, text) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"place": F.lit("kept"), "n": F.lit(7)}).repartition(3)
    for length in (20, 33) if group_bytes > 200 else (20,):
        got = [(r.doc_id, r.text, bytes(r.rest), [tuple(s) for s in r.removed], r.place, r.n_bytes) for r in remove_repeats(documents, ["doc_id", "text", "place"], length).collect()]
        wanted = [(i, t, rest, spans, "kept", len((t or "").encode())) for (i, t), (rest, spans) in zip(rows, plainly(texts, length), strict=True)]
        assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string"), ["doc_id"]).collect() == []


def test_a_clashing_name_is_refused(spark):
    with pytest.raises(ValueError, match="rest"):
        remove_repeats(spark.createDataFrame([], "doc_id bigint, text string, rest int"), ["rest"])


def test_matching_statistics():
    data = np.frombuffer(b"banana" b"bandana" b"na", np.uint8)
    bounds = np.array([0, 6, 13, 15])
    texts = ["banana", "bandana", "na"]
    starts = [(k, i) for k, t in enumerate(texts) for i in range(len(t) + 1)]

    def longest(k, i):
        rest = texts[k][i:]
        return max(n for n in range(len(rest) + 1) if n == 0 or any(texts[m][j:].startswith(rest[:n]) for m, j in starts if (m, j) != (k, i)))

    assert RunIndex(data, bounds, np.zeros(3, bool)).matching_statistics().tolist() == [longest(k, i) for k, i in starts]


def test_equal_strings_share_an_anchor():
    draw = np.random.default_rng(2)
    data = draw.integers(97, 99, 400).astype(np.uint8)
    bounds = np.array([0, 3, 150, 150, 400])
    starts, ends, anchors, _ = segments(data, bounds, 12, 6)
    inside = {}
    for start, end, anchor in zip(starts.tolist(), ends.tolist(), anchors.tolist(), strict=True):
        for at in range(start, end - 11):
            assert at not in inside
            inside[at] = anchor
    assert sorted(inside) == [i for a, b in zip(bounds[:-1], bounds[1:], strict=True) for i in range(a, b - 11)]
    by_string = {}
    for at, anchor in inside.items():
        assert by_string.setdefault(data[at : at + 12].tobytes(), anchor) == anchor
