"""Accuracy on held-out texts in invented languages, and odd texts."""

import random

from tallyscope.llm.language import identify_languages, learn_languages

SYLLABLES = {"aa": ["an", "the", "ing", "er", "on"], "bb": ["ée", "eau", "ou", "ne", "la"], "cc": ["sch", "ung", "ß", "ei", "on"]}


def test_held_out_accuracy(spark):
    draw = random.Random(1)
    text = lambda lang, n: " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(n))
    rows = [(k, text(lang, draw.choice([4, 40, 400])), lang, "x") for k, lang in enumerate(draw.choices(list(SYLLABLES), weights=[8, 1, 1], k=900))]
    odd = [(1000, None, "aa", "x"), (1001, "", None, "x"), (1002, "123 !?", "bb", "x"), (1003, text("bb", 50), None, "x"), (1003, text("bb", 50), None, "x")]
    frame = spark.createDataFrame(rows + odd, "doc_id int, text string, lang string, score string")
    model = learn_languages(frame.where("doc_id % 3 <> 0"), per_language=200)
    found = {r.doc_id: r for r in identify_languages(frame, model, ["doc_id"]).collect()}
    held_out = [(k, lang) for k, _, lang, _ in rows if k % 3 == 0]
    assert sum(found[k].lang_pred == lang for k, lang in held_out) >= 0.97 * len(held_out)
    assert [(found[k].lang_pred, found[k].score) for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert found[1003].lang_pred == "bb" and all(0 <= r.score <= 1 for r in found.values())
    assert identify_languages(frame.limit(0), model, ["doc_id"]).collect() == []
    assert learn_languages(frame.where("lang IS NULL")) is None
    assert {r.lang_pred for r in identify_languages(frame, None, ["doc_id"]).collect()} == {"und"}
