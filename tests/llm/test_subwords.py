"""Own encoding and decoding against the sentencepiece library."""

import os
import random

import pytest

from tallyscope.llm import subwords
from tallyscope.llm.subwords import Vocabulary, encode_texts, read_model

TEXTS = [
    "Plain words, twice: plain words.", "", " ", "  a  b ", " lead", "trail ", "tab\tand\nlines\r\n", "Größe déjà vu ñandú", "日本語のテキスト と 空白", "🙂🙃 ok‍",
    "a▁b", "x" * 5000, "ab" * 300 + " " * 70 + "cd", "<s> </s> <unk> <0x41>", " nbsp ﬁ ½", "0123456789 3.14 -5e10", "\x01\x7f", "THTHER!! ONERSTAN!!",
]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return read_model("piece_bpe_32k.model")


def test_equals_the_library(model):
    vocabulary = Vocabulary(model)
    draw = random.Random(4)
    letters = "aeinorst  éß.\n世"
    texts = TEXTS + ["".join(draw.choices(letters, k=draw.randrange(200))) for _ in range(500)]
    encoded = vocabulary.encode(texts)
    assert encoded == vocabulary.library.encode(texts)
    assert [vocabulary.decode(ids) for ids in encoded] == vocabulary.library.decode(encoded)


def test_side_by_side_equals_one_agenda(model):
    vocabulary = Vocabulary(model)
    draw = random.Random(6)
    words = ["".join(draw.choices("▁abcdehilnorstué漢", k=draw.randrange(1, 40))) for _ in range(500)]
    assert vocabulary.agendas(words) == [vocabulary.agenda(word) for word in words]


def test_forgetting_changes_no_ids(model, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED", 50)
    vocabulary = Vocabulary(model)
    draw = random.Random(8)
    for _ in range(8):
        texts = [" ".join("".join(draw.choices("abcé", k=draw.randrange(1, 4))) for _ in range(30)) for _ in range(5)]
        assert vocabulary.encode(texts) == vocabulary.library.encode(texts)
    assert len(vocabulary.known.hashes) < 250


def test_on_a_table(spark, model):
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*TEXTS, None])], "doc_id bigint, text string, ids string")
    library = Vocabulary(model).library
    rows = encode_texts(documents, model, ["doc_id"]).collect()
    assert {r.doc_id: r.ids for r in rows} == dict(enumerate(library.encode([*TEXTS, ""])))
    assert encode_texts(documents.limit(0), model, ["doc_id"]).collect() == []
