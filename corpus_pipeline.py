"""From raw documents to token ids: one table through five steps, each written before the next begins.

``run`` reads the documents of a data folder.  Documents in no known language
go, one of each group of near copies stays, documents that hold benchmark
passages go, secrets are masked, and what is left is encoded for training.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm.decontamination import find_benchmark_text
from tallyscope.llm.language import UNKNOWN, identify_languages, learn_languages
from tallyscope.llm.ngram_join import one_of_each_class
from tallyscope.llm.secrets import mask_secrets
from tallyscope.llm.subwords import encode_texts, read_model
from tallyscope.llm.tables import saved
from tallyscope.sources.tables import read_table

#: A word: letters, digits and all characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Benchmark passages have at least this many words; shorter items are too common to tell anything.
PASSAGE_WORDS = 10
#: A document stays if its likeliest language has at least this probability.
LEAST_SCORE = 0.4


def _judged(docs: DataFrame, judge: Callable[[DataFrame, list[str]], DataFrame], stays: Column) -> DataFrame:
    """The documents for which ``stays`` holds, a condition on the columns that ``judge`` adds, whatever the documents' own are called."""
    names = {c: c if c in ("doc_id", "text") else f"own_{c}" for c in docs.columns}
    judged = judge(docs.withColumnsRenamed(names), list(names.values()))
    return judged.where(stays).select(*[F.col(f"`{name}`").alias(c) for c, name in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those that resemble no language of the labelled documents.

    If no document is labelled, there is nothing to resemble, and every text with a letter stays.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)
    return _judged(docs, lambda texts, keep: identify_languages(texts, model, keep), known)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of documents that share 80 % or more of their five-word shingles."""
    return one_of_each_class(docs, words=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item; items of fewer words are not looked for."""
    passages = read_table(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(WORD)) >= PASSAGE_WORDS)
    return _judged(docs, lambda texts, keep: find_benchmark_text(texts, passages, keep, PASSAGE_WORDS), F.size("spans") == 0)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens, and counts the characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The subword ids of every document that is left."""
    encoded = encode_texts(docs, read_model("piece_bpe_32k.model"), ["doc_id", "lang", "source"])
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", hide_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
