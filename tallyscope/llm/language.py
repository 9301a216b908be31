"""Language identification with a small convolutional network over bytes, trained and applied in numpy.

Texts are lower-cased and cut into windows of a fixed number of bytes.  Filters
of several widths slide over a window, the strongest response of each filter is
kept, and a softmax layer turns these into probabilities of the languages.  A
document's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm.text_arrays import pieces, utf8
from tallyscope.sources.tables import read_table

WINDOW = 256
#: Width in bytes of each filter.
WIDTHS = np.repeat([2, 3, 4], 16)
#: Numbers that stand for a byte value.
DEPTH = 8
#: Training windows per language; the sample is the only part of the corpus that reaches the driver.
SAMPLE_PER_LANGUAGE = 1500
#: The answer for a text without letters.
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """The vector of each byte value, filters (offset and depth, filter), the output layer, and the languages in its order."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """What every filter answers at every place of every window."""
        width, places = max(WIDTHS), windows.shape[1] - max(WIDTHS) + 1
        flat = np.take(self.vectors, windows.astype(np.intp).ravel(), axis=0).reshape(len(windows), -1)
        slid = np.lib.stride_tricks.sliding_window_view(flat, width * DEPTH, axis=1)[:, ::DEPTH]
        return (np.ascontiguousarray(slid).reshape(-1, width * DEPTH) @ self.filters).reshape(len(windows), places, -1)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in every window, a few windows at a time to stay in the processor's cache."""
        best = np.empty((len(windows), len(WIDTHS)), np.float32)
        for start in range(0, len(windows), 32):
            left = self.responses(windows[start : start + 32])
            while left.shape[1] > 1:
                half = (left.shape[1] + 1) // 2
                left = np.maximum(left[:, :half], left[:, -half:])
            best[start : start + 32] = left[:, 0]
        return best

    def probabilities(self, strongest: np.ndarray) -> np.ndarray:
        scores = np.maximum(strongest, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts and the text each belongs to.

    The last window of a long text reaches back so as to be full; a short text
    is filled up with spaces.  A text without bytes has one window of spaces.
    """
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-sizes // WINDOW))
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    starts = np.minimum(starts, np.maximum(sizes[owner] - WINDOW, 0)) + bounds[owner]
    padded = np.append(data, np.full(WINDOW, 32, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    short = np.flatnonzero(sizes[owner] < WINDOW)
    windows[short] = np.where(np.arange(WINDOW) < sizes[owner[short], None], windows[short], 32)
    return windows, owner


def train(texts: list[str], languages: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 1) -> LanguageModel:
    """Fit the network to labelled excerpts by gradient descent with adaptive steps (Adam)."""
    names = sorted(set(languages))
    windows, owner = cut_windows(*utf8(pc.utf8_lower(pa.array(texts, pa.string()))))
    target = np.searchsorted(names, languages)[owner]
    draw = np.random.default_rng(seed)
    normal = lambda scale, *shape: draw.normal(0, scale, shape).astype(np.float32)
    reach = np.repeat(np.arange(max(WIDTHS)), DEPTH)[:, None] < WIDTHS
    model = LanguageModel(names, normal(0.5, 256, DEPTH), normal(0.3, *reach.shape) * reach, normal(0.1, len(WIDTHS), len(names)), np.zeros(len(names), np.float32))
    parameters = [model.vectors, model.filters, model.weights, model.bias]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    share = np.bincount(target, minlength=len(names))
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            x, y = windows[rows], target[rows]
            responses = model.responses(x)
            places = responses.argmax(axis=1)
            strongest = np.take_along_axis(responses, places[:, None], axis=1)[:, 0]
            error = model.probabilities(strongest)
            error[np.arange(len(y)), y] -= 1
            error *= (len(target) / len(names) / share[y])[:, None] / len(y)
            back = (error @ model.weights.T) * (strongest > 0)
            seen = np.stack([np.take_along_axis(x, places + offset, axis=1) for offset in range(max(WIDTHS))], axis=2)
            to_filters = np.einsum("rfod,rf->odf", model.vectors[seen], back).reshape(model.filters.shape) * reach
            to_vectors = np.zeros_like(model.vectors)
            np.add.at(to_vectors, seen, np.einsum("odf,rf->rfod", model.filters.reshape(max(WIDTHS), DEPTH, -1), back))
            gradients = [to_vectors, to_filters, np.maximum(strongest, 0).T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, s in zip(parameters, gradients, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def learn_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model to the rows of documents that have ``text`` and ``lang``; None if there are none.

    Every language gives about ``per_language`` excerpts of one window, drawn
    evenly from its documents and from all places in their texts.
    """
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64(*(c for c in documents.columns)).alias("draw"))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    start = F.pmod(F.xxhash64("draw"), F.greatest(F.lit(1), F.length("text") - WINDOW + 1)) + 1
    sample = (
        labelled.where(F.pmod("draw", F.lit(1 << 30)) < rates[F.col("lang")] * (1 << 30))
        .select("lang", F.substr("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
        .limit(2 * per_language * len(counts))
        .collect()
    )
    sample = sorted(tuple(row) for row in sample)
    return train([text for _, text in sample], [lang for lang, _ in sample]) if sample else None


def identify_languages(documents: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The language of every whole text.

    Returns the columns of documents named in ``keep``, ``lang_pred`` and
    ``score``, the mean probability of that language.  A null text or one
    without a letter is ``und`` with score 0, and so is every text when there is
    no model; equal probabilities go to the first language in alphabetical order.
    """
    kind = {field.name: field.dataType.simpleString() for field in documents.schema.fields}
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def one(piece: pa.RecordBatch) -> pa.RecordBatch:
        model, text = shared.value, piece.column("text")
        lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names, scores = np.full(piece.num_rows, UNKNOWN, object), np.zeros(piece.num_rows)
        if model and lettered.any():
            windows, owner = cut_windows(*utf8(pc.utf8_lower(text)))
            likely = model.probabilities(model.strongest(windows))
            mean = np.add.reduceat(likely, np.searchsorted(owner, np.arange(piece.num_rows))) / np.bincount(owner)[:, None]
            best = mean.argmax(axis=1)
            names = np.where(lettered, np.array(model.languages, object)[best], UNKNOWN)
            scores = np.where(lettered, np.clip(mean[np.arange(len(best)), best], 0, 1), 0.0)
        found = [pa.array(names.tolist(), pa.string()), pa.array(scores, pa.float64())]
        return pa.RecordBatch.from_arrays([piece.column(c) for c in keep] + found, [*keep, "lang_pred", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield one(piece)

    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, "".join(f"`{c}` {kind[c]}, " for c in keep) + "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled documents; the rest are held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = documents.withColumn("held_out", held_out)
    return identify_languages(documents, learn_languages(documents.where("NOT held_out")), ["doc_id", "held_out"])
