"""Each stage of the corpus pipeline on invented documents."""

import os

import pytest

import corpus_pipeline
from tallyscope.llm.subwords import Vocabulary, read_model

PASSAGE = "which of these seven invented rivers runs past the old mill at Corstead and why"


def documents(spark, texts, **extra):
    """Documents with these texts; ``extra`` adds constant text columns."""
    names = "doc_id bigint, text string, lang string, source string, n_chars bigint" + "".join(f", {c} string" for c in extra)
    return spark.createDataFrame([(k, t, "en" if k % 2 else None, "made up", len(t or ""), *extra.values()) for k, t in enumerate(texts)], names)


def test_languages(spark):
    english = ["The weather was plain and the road was long that day."] * 12
    docs = documents(spark, [*english, "12 + 30 = 42", "", None], score="a", lang_pred="b")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.score, r.lang_pred) for r in kept.collect()) == [(k, "a", "b") for k in range(12)]


def test_unlabelled_documents_stay(spark):
    texts = ["A plain sentence about the weather.", "これは文です。", "é", "12 + 30 = 42", "", None]
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_near_copies(spark):
    text = " ".join(f"word{k}" for k in range(60))
    docs = documents(spark, [text, text + " more", text, "something else altogether that stands alone here", None])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    ids = sorted(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns and len(ids) == 3 and ids[1:] == [3, 4]


def test_benchmark_passages(spark, tmp_path):
    items = [("long", PASSAGE), ("short", "Yes"), ("none", None), ("nine", "one two three four five six seven eight nine")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"Seen: {PASSAGE.upper()}!", "Yes, of course.", items[3][1], " ".join(PASSAGE.split()[:9]), None]
    kept = corpus_pipeline.drop_benchmark_text(spark, documents(spark, texts, items="a", spans="b"), str(tmp_path))
    assert sorted((r.doc_id, r["items"], r.spans) for r in kept.collect()) == [(k, "a", "b") for k in (1, 2, 3, 4)]


def test_secrets(spark):
    # The password is made up for this test.
    docs = documents(spark, ["password = abcdefgh12345678 and more", "nothing here", None], secrets="a")
    hidden = {r.doc_id: (r.text, r.n_chars, r.secrets) for r in corpus_pipeline.hide_secrets(spark, docs, "").collect()}
    assert "abcdefgh" not in hidden[0][0] and hidden[0][0].endswith(" and more") and hidden[0][1] == len(hidden[0][0])
    assert hidden[1] == ("nothing here", 12, "a") and hidden[2] == (None, None, "a")


def test_encoding(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    texts = ["Plain words.", "", None]
    library = Vocabulary(read_model("piece_bpe_32k.model")).library
    rows = corpus_pipeline.encode(spark, documents(spark, texts, ids="a"), "").collect()
    assert {r.doc_id: (r.ids, r.n_tokens) for r in rows} == {k: (ids, len(ids)) for k, ids in enumerate(library.encode(["Plain words.", "", ""]))}
