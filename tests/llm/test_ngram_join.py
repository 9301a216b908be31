"""The similarity join against a comparison of every pair, on texts invented for the tests."""

import random
import re

import numpy as np

from tallyscope.llm.ngram_join import _meeting_points, _with_sets, alike, marks, one_of_each_class, search, shingle_sets, similarity_classes, sketch


def brute_force(rows, words, percent):
    """Component and set size of each row, by comparing all pairs."""

    def shingles(text):
        found = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        if len(found) < words:
            return {tuple(found)} if found else set()
        return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}

    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label, strict=True):
        least[x] = min(least.get(x, doc_id), doc_id)
    return sorted((doc_id, len(s), least[x]) for (doc_id, _), s, x in zip(rows, sets, label, strict=True))


def invented_rows():
    """Random texts with exact copies, near copies, a chain of edits, a passage that many share, and odd texts."""
    draw = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    text = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage = text(60)
    bodies = [text(draw.choice([3, 12, 40, 90, 400])) for _ in range(25)] + [text(40) + passage for _ in range(25)]
    for body in bodies[:20]:
        bodies.append(list(body))
        for _ in range(3):
            body = list(body)
            body[draw.randrange(len(body))] = "edited"
            bodies.append(body)
    rows = [(7 * i + 3, " ".join(body)) for i, body in enumerate(bodies)]
    rows += [(1, None), (2, ""), (4, " \t\n"), (5, "One"), (6, "one"), (8, "one two"), (9, "ONE  TWO\n"), (8, "one two")]
    draw.shuffle(rows)
    return rows


def test_classes_match_all_pairs(spark):
    rows = invented_rows()
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id bigint, text string, set_id string, component_id int")
    found = similarity_classes(documents, words=3, percent=90, block_shingles=500)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 3, 90)


def test_looser_links_on_longer_shingles(spark):
    rows = invented_rows()
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, similarity_classes(documents, words=5, percent=80).collect())) == brute_force(rows, 5, 80)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert similarity_classes(empty).collect() == []


def test_search_finds_every_link():
    import pyarrow as pa

    texts = [t for _, t in invented_rows()]
    sets = [s for s in shingle_sets(pa.record_batch({"text": pa.array(texts, pa.string())}), 3) if len(s)]
    group = np.arange(2 * len(sets))
    linked = list(search(sets, sets, 90, group))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            overlap = len(set(a.tolist()) & set(b.tolist()))
            if 100 * overlap >= 90 * (len(a) + len(b) - overlap):
                assert group[i] == group[len(sets) + j]
    assert linked


def test_one_document_of_each_class_stays(spark):
    rows = invented_rows()
    documents = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id bigint, text string, row_key bigint")
    kept = sorted(r.doc_id for r in one_of_each_class(documents, words=3, percent=90).collect())
    assert kept == sorted({doc_id for doc_id, size, least in brute_force(rows, 3, 90) if size == 0 or doc_id == least})


def test_linked_sets_share_a_mark():
    draw = np.random.default_rng(3)
    for percent in (50, 80, 90, 97):
        for size in [*range(1, 40), 150, 400]:
            for _ in range(20):
                union = np.unique(draw.integers(-(2**63), 2**63 - 1, size))
                order = draw.permutation(size)
                apart = size - -(-percent * size // 100)
                split = draw.integers(0, apart + 1)
                a, b = np.delete(union, order[:split]), np.delete(union, order[split:apart])
                assert not apart or np.intersect1d(marks(a, percent), marks(b, percent)).size


def test_phrases_in_common_bring_no_texts_together(spark):
    # Texts made up for the test: each is made of phrases that other texts hold too, but no two are alike.
    draw = random.Random(9)
    phrases = [" ".join(f"w{draw.randrange(900)}" for _ in range(6)) for _ in range(400)]
    rows = [(i, " ".join(draw.sample(phrases, 40))) for i in range(300)]
    rows.append((300, rows[0][1] + " end"))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = _with_sets(documents, "doc_id bigint", 3, 90).cache()
    ids = {r.set_id for r in sets.where("doc_id IN (0, 300)").collect()}
    assert [{r.a, r.b} for r in _meeting_points(sets).collect()] == [ids]


def test_marks_are_shuffled_once(spark):
    documents = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d f")], "doc_id bigint, text string")
    met = _meeting_points(_with_sets(documents, "doc_id bigint", 3, 50))
    assert met._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(mark") == 1


def test_sketches_keep_every_link_and_part_other_sets():
    draw = np.random.default_rng(4)
    for percent, size in [(p, n) for p in (50, 80, 90) for n in (1, 5, 31, 33, 64, 400, 3000)]:
        union = np.unique(draw.integers(-(2**63), 2**63 - 1, size))
        apart = size - -(-percent * size // 100)
        linked = [sketch(np.delete(union, draw.permutation(size)[:apart])), sketch(union)]
        assert list(alike(linked[:1], linked[1:], percent, np.arange(2))) == [(0, 0)]
    half = [np.concatenate([union[:1500], draw.integers(0, 2**62, 1500)]) for _ in range(3)]
    assert not list(alike([sketch(half[0])], [sketch(s) for s in half[1:]], 80, np.arange(3)))


def test_texts_that_only_meet_through_others_are_not_searched_together(spark, monkeypatch):
    # Texts made up for the test: each shares half of its words with the next, so all of them meet, but no two are alike.
    from tallyscope.llm import ngram_join

    found = []
    whole = ngram_join.components
    monkeypatch.setattr(ngram_join, "components", lambda links, job: found.append((job, links.count())) or whole(links, job))
    rows = [(i, " ".join(f"w{k}" for k in range(200 * i, 200 * i + 400))) for i in range(30)]
    classes = similarity_classes(spark.createDataFrame(rows, "doc_id bigint, text string"), words=3, percent=80)
    assert all(r.component_id == r.doc_id for r in classes.collect())
    assert found == [("ngram-families", 0), ("ngram-links", 0)]
