"""Encoding and decoding with a SentencePiece vocabulary of the merging kind (BPE).

A text is a row of symbols, at first its characters.  An agenda holds all
adjacent pairs that join to a piece of the vocabulary, ordered by the piece's
score and then by place; the first pair is joined, its neighbours enter the
agenda, and so on until it is empty.  Text is cut where no piece of the vocabulary could
span two neighbouring bytes; the stretches between are encoded on their own and
remembered by hash.  New stretches of a batch run through their agendas side by
side in numpy.  Each is checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm.text_arrays import pieces, span_hashes, utf8
from tallyscope.sources.tables import read_table

SPACE = "▁"
#: Longer stretches run through an agenda of their own.
SIDE_BY_SIDE = 64
#: Stretches that run side by side.
TOGETHER = 12_000
#: Remembered stretches in one worker; past that, the half met longest ago is forgotten.
REMEMBERED = 200_000
_NEVER = np.int64(1) << 62


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Remembered:
    """Ids of stretches by the hash of their spelling."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts, self.met = np.zeros((3, 0), np.int64)
        self.ids = np.zeros(0, np.int32)
        self.time = 0

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes

    def forget(self) -> None:
        """Drops the half met longest ago."""
        recent = np.sort(np.argsort(self.met, kind="stable")[len(self.met) // 2 :])
        self.ids = self.ids[_ranges(self.starts[recent], self.counts[recent])]
        self.hashes, self.counts, self.met = self.hashes[recent], self.counts[recent], self.met[recent]
        self.starts = np.cumsum(self.counts) - self.counts

    def add(self, hashes: np.ndarray, found: list[list[int]]) -> None:
        """Adds stretches that it lacks."""
        counts = np.array([len(ids) for ids in found], np.int64)
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32, counts.sum()))
        merged = np.append(self.hashes, hashes)
        order = np.argsort(merged)
        self.hashes = merged[order]
        self.starts, self.counts = np.append(self.starts, starts)[order], np.append(self.counts, counts)[order]
        self.met = np.append(self.met, np.full(len(hashes), self.time))[order]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of known stretches start, and how many each has."""
        at = np.searchsorted(self.hashes, hashes)
        self.met[at] = self.time
        return self.starts[at], self.counts[at]


class Vocabulary:
    """The pieces of a model, what pairs join to them, and the ids of single bytes."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i) for i in range(size)]
        names = self.library.id_to_piece(list(range(size)))
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("a piece of this model holds a space after another character; such models are not supported")
        scores = {name: self.library.get_score(i) for name, i in self.ids.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.symbols = {name: n for n, name in enumerate(dict.fromkeys([*self.ids, *chain.from_iterable(self.ids)]))}
        self.joins: dict[tuple[str, str], tuple[int, str]] = {}
        for name in self.ids:
            for cut in range(1, len(name)):
                if name[:cut] in self.symbols and name[cut:] in self.symbols:
                    self.joins[name[:cut], name[cut:]] = places[scores[name]], name
        pairs = sorted((self.symbols[a] << 32 | self.symbols[b], place, self.symbols[name]) for (a, b), (place, name) in self.joins.items())
        self.pairs, self.places, self.joined = np.array([*pairs, (_NEVER, 0, 0)], np.int64).T.copy()
        self.names = list(self.symbols)
        self.numbers = np.array([*(self.ids.get(name, -1) for name in self.names), -1])
        self.numbered = np.full(0x110000, -1, np.int64)
        for name, number in self.symbols.items():
            if len(name) == 1:
                self.numbered[ord(name)] = number
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [bytes([self.bytes.index(i)]) if self.library.is_byte(i) else b"" if self.library.is_control(i) else names[i].replace(SPACE, " ").encode() for i in range(size)]
        self.spelled[self.library.unk_id()] = " ⁇ ".encode()
        lengths = np.array([len(spelling) for spelling in self.spelled])
        self.spelling = np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(self.spelled), np.uint8)
        self.known = Remembered()
        self.spanned = self._spanned_bytes()

    def _spanned_bytes(self) -> np.ndarray:
        """Which bytes may follow each other inside a stretch: those that do in some piece, and the later bytes of a character."""
        spanned = np.zeros((256, 256), bool)
        spanned[:, 0x80:0xC0] = True
        for name in self.ids:
            spelling = np.frombuffer(name.replace(SPACE, " ").encode(), np.uint8)
            spanned[spelling[:-1], spelling[1:]] = True
        # A line feed keeps apart what the library is asked about, so it must join to nothing.
        return spanned if not (spanned[10, :0x80].any() or spanned[:, 10].any()) else np.ones((256, 256), bool)

    def _as_ids(self, parts: list[str]) -> list[int]:
        """Ids of symbols; one that is no piece is spelled in bytes."""
        found = []
        for part in parts:
            number = self.ids.get(part)
            found += [self.bytes[b] for b in part.encode()] if number is None else [number]
        return found

    def agenda(self, text: str) -> list[int]:
        """The ids of one stretch."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        waiting: list[tuple[int, int, int, str]] = []

        def enter(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (join := self.joins.get((parts[left], parts[right]))):
                heapq.heappush(waiting, (join[0], left, right, join[1]))

        for at in range(len(parts) - 1):
            enter(at, at + 1)
        while waiting:
            _, left, right, name = heapq.heappop(waiting)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != name:
                continue
            parts[left], parts[right] = name, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            enter(before[left], left)
            enter(left, after[left])
        return self._as_ids([part for part in parts if part is not None])

    def _best(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the agenda and index of the join of each pair; `_NEVER` if it joins to nothing."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.places[at] << 32 | at, _NEVER)

    def agendas(self, texts: list[str]) -> list[list[int]]:
        """Ids of many short stretches, each as from its own `agenda`: a step makes the first join of every one that has any."""
        characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.numbered[characters]
        symbols = np.where(symbols < 0, len(self.names) + characters, symbols)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        best = np.append(np.where(owner[1:] == owner[:-1], self._best(symbols[:-1], symbols[1:]), _NEVER), _NEVER)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            first = np.minimum.reduceat(best >> 32, starts)
            open_ = first < _NEVER >> 32
            counts = np.diff(np.append(starts, len(symbols)))
            stays = np.repeat(open_, counts)
            done.append((owner[~stays], symbols[~stays]))
            hits = np.flatnonzero(stays & (best >> 32 == np.repeat(first, counts)))
            hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])] if len(hits) else hits
            symbols[hits] = self.joined[best[hits] & 0xFFFFFFFF]
            stays[hits + 1] = False
            place = np.cumsum(stays)[hits] - 1
            best[hits] = 0
            symbols, owner, best = symbols[stays], owner[stays], best[stays]
            if len(symbols):
                for left in (place - 1, place):
                    left = left[left >= 0]
                    right = np.minimum(left + 1, len(symbols) - 1)
                    best[left] = np.where((owner[left] == owner[right]) & (left < right), self._best(symbols[left], symbols[right]), _NEVER)
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        symbols = symbols[order]
        ids = self.numbers[np.minimum(symbols, len(self.names))]
        if (ids < 0).any():
            spelled = [[i] if i >= 0 else self._as_ids([self.names[s] if s < len(self.names) else chr(s - len(self.names))]) for i, s in zip(ids.tolist(), symbols.tolist(), strict=True)]
            owner = np.repeat(owner[order], [len(x) for x in spelled])
            flat = list(chain.from_iterable(spelled))
        else:
            owner, flat = owner[order], ids.tolist()
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
        return [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _learned(self, stretches: list[str]) -> list[list[int]]:
        """Ids of new stretches, compared with the library's answer."""
        short = [k for k, s in enumerate(stretches) if len(s) <= SIDE_BY_SIDE]
        found: list[list[int] | None] = [None] * len(stretches)
        for start in range(0, len(short), TOGETHER):
            part = short[start : start + TOGETHER]
            for k, ids in zip(part, self.agendas([stretches[k] for k in part]), strict=True):
                found[k] = ids
        found = [self.agenda(s) if ids is None else ids for s, ids in zip(stretches, found, strict=True)]
        # The library puts a space before a text; a line feed after it leaves the stretch as it is.
        apart = self.library.encode("\n")
        plain = [s[1:].replace(SPACE, " ") if s[0] == SPACE else "\n" + s.replace(SPACE, " ") for s in stretches]
        for stretch, ids, theirs in zip(stretches, found, self.library.encode(plain, num_threads=1), strict=True):
            if stretch[0] != SPACE:
                theirs = theirs[len(apart) :]
            if ids != theirs and stretch != SPACE:
                raise ValueError(f"the sentencepiece library encodes {stretch!r} as {theirs}, not as {ids}")
        return found

    def encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a whole column back to back, as the library gives them without begin and end marks, and where each text's start."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        data, bounds = utf8(pc.binary_join_element_wise(pc.if_else(pc.equal(texts, nothing), nothing, space), texts, nothing))
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[1:] |= ~self.spanned[data[:-1], data[1:]]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self.known.time += 1
        fresh = self.known.lacks(hashes)
        if len(self.known.hashes) > REMEMBERED and fresh.any():
            self.known.forget()
            fresh = self.known.lacks(hashes)
        if fresh.any():
            spans = zip(starts[first[fresh]].tolist(), ends[first[fresh]].tolist(), strict=True)
            raw = data.tobytes()
            self.known.add(hashes[fresh], self._learned([raw[a:b].decode().replace(" ", SPACE) for a, b in spans]))
        at, counts = (part[which] for part in self.known.look_up(hashes))
        offsets = np.append(0, np.cumsum(counts))[np.searchsorted(starts, bounds)]
        return self.known.ids[_ranges(at, counts)], offsets

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of every text."""
        ids, offsets = self.encoded(pa.array(texts, pa.string()))
        return [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]

    def decoded(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of a column of ids that came from texts."""
        starts, lengths, spelled = self.spelling
        data = spelled[_ranges(starts[ids], lengths[ids])]
        bounds = np.append(0, np.cumsum(lengths[ids]))[offsets]
        kept = np.ones(len(data), bool)
        kept[bounds[:-1][np.diff(bounds) > 0]] = False
        bounds = np.append(0, np.cumsum(kept))[bounds]
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[kept])).cast(pa.string())

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that encoding puts before a text is taken off again."""
        return b"".join(map(self.spelled.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


_vocabularies: dict[bytes, Vocabulary] = {}


def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per worker and model, with what it remembers."""
    if model not in _vocabularies:
        _vocabularies.clear()
        _vocabularies[model] = Vocabulary(model)
    return _vocabularies[model]


def encode_texts(documents: DataFrame, model: bytes, keep: list[str]) -> DataFrame:
    """Subword ids of every whole text, and the text that they decode to.

    ``model`` is the content of a SentencePiece model file.  Returns the columns
    of documents named in ``keep``, ``ids`` and ``decoded``.  A null text counts
    as empty and has no ids; repeated rows each keep their result.
    """
    kind = {field.name: field.dataType.simpleString() for field in documents.schema.fields}
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids, offsets = vocabulary.encoded(piece.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                columns = [*(piece.column(c) for c in keep), lists, vocabulary.decoded(ids, offsets)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "ids", "decoded"])

    schema = "".join(f"`{c}` {kind[c]}, " for c in keep) + "ids array<int>, decoded string"
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    import os

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of every document, as a count and a digest, and a digest of the text they decode to."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), read_model("piece_bpe_32k.model"), ["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
