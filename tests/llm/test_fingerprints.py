"""Recovered differences against sets of paragraphs; texts are invented."""

import random
import re

from tallyscope.llm.fingerprints import compare_versions


def paragraphs(text):
    return {p for p in re.split(r"[\r\n.!?]+", text or "") if p.strip(" ")}


def test_differences_are_recovered(spark):
    draw = random.Random(8)
    text = lambda n: "".join(f"{draw.choice('abcé')} {draw.randrange(50)}{draw.choice(['. ', chr(10), '!?'])}" for _ in range(n))
    rows = []
    for k in range(120):
        a = text(draw.choice([0, 1, 5, 40, 300]))
        rows.append((k, a, draw.choice([a, a + text(3), a[: len(a) // 2] + text(30), text(50), None])))
    rows += [(120, None, None), (121, "", " . "), (121, "", " . "), (122, "one", "one")]
    versions = spark.createDataFrame(rows, "doc_id bigint, text string, later string")
    found = compare_versions(versions, ["doc_id"], {"f": "text", "g": "later"}, {"near": ("text", "later")}).collect()
    assert len(found) == len(rows)
    for row, (doc_id, a, b) in zip(sorted(found, key=lambda r: r.doc_id), rows, strict=True):
        left, right = paragraphs(a), paragraphs(b)
        assert row.doc_id == doc_id and len(row.near_paragraphs) == len(left ^ right)
        assert abs(row.near - (2 * len(left & right) / (len(left) + len(right)) if left or right else 1)) < 1e-9
        assert (row.f == row.g) == (left == right)
    assert compare_versions(versions.limit(0), ["doc_id"], {"f": "text"}, {}).collect() == []


def test_long_paragraphs_keep_the_digests_of_unchanged_parts(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randrange(2, 9)))
    spaced = lambda n: " ".join(word() for _ in range(n))[:n]
    unspaced = lambda n: "".join(chr(draw.randrange(0x4E00, 0x9000)) + "。" * (draw.random() < 0.1) for _ in range(n))[:n]
    rows = []
    for text in (spaced, unspaced, lambda n: (word() + " ") * n):
        for n in (200, 1000, 20000):
            for _ in range(10):
                a = text(n)[:n]
                rows.append((n, a, a[: n // 2] + text(n)[: n // 2], "An addition " + a, text(n)[:n]))
    versions = spark.createDataFrame(rows, "n int, text string, edited string, longer string, other string")
    pairs = {name: ("text", name) for name in ("edited", "longer", "other")}
    for row in compare_versions(versions, ["n"], {}, pairs).collect():
        assert row.edited > row.other and row.longer > row.other
        if row.n >= 1000:
            assert row.edited > 0.2 and row.longer > 0.5
