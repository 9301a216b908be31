"""Search for secrets in texts: rules are regular expressions, a trigram index picks the texts worth matching.

From each rule follows which trigrams a match must contain, as an expression
of ANDs and ORs.  Every batch of texts gets an inverted index of trigrams; a
rule's expression is answered from its postings, and only the texts that remain
are matched.  A rule that demands no trigram is matched against every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm.text_arrays import LOWER, pieces, utf8
from tallyscope.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if the given group has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What stands between the lines of a key: line ends, also written out as \n, indentation, quotation marks.
_BETWEEN = r"(?:\\[nrt]|[^\w-])++"
_LONG = r"[A-Za-z0-9+/=]{20,}+"
_FIELD = r"[A-Za-z][A-Za-z-]*: (?:(?!\s[A-Za-z0-9+/=]{40})[^\r\n\\])*+"
_MARGIN = r"[^\w\r\n\\-]*+"
_LINE_END = r"(?:(?:\\++r)?\\++n|\r?\n|\r)"
#: A private key from its heading to the matching end, whatever lies between.  If the end is missing, it reaches
#: over header fields, long stretches of base64, and the lines right below that hold nothing but shorter ones.
_PRIVATE_KEY = (
    r"-----BEGIN (?P<label>[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END (?P=label)-----"
    rf"|(?:(?:{_BETWEEN}{_FIELD})*{_BETWEEN}{_LONG}(?:{_BETWEEN}{_LONG})*)?"
    rf"(?:{_MARGIN}{_LINE_END}{_MARGIN}[A-Za-z0-9+/=]++(?={_MARGIN}(?:{_LINE_END}|\Z)))*)"
)

RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
)

#: A trigram expression: True (anything), a trigram, or ("and" | "or", parts).
Query = bool | str | tuple[str, list["Query"]]
#: Strings followed side by side before they become trigrams.
_FOLLOWED = 64
_ROWS = 1 << 14


def _all_of(parts: list[Query]) -> Query:
    parts = [p for p in parts if p is not True]
    return True if not parts else parts[0] if len(parts) == 1 else ("and", parts)


def _any_of(parts: list[Query]) -> Query:
    return True if not parts or any(p is True for p in parts) else parts[0] if len(parts) == 1 else ("or", parts)


def _strings(items: list) -> set[str] | None:
    """The lower-cased strings that a parsed expression matches, if they are few; else None."""
    found = {""}
    for kind, value in items:
        if kind is ops.LITERAL:
            choices = {chr(value).lower()}
        elif kind is ops.IN and all(k is ops.LITERAL for k, _ in value):
            choices = {chr(v).lower() for _, v in value}
        elif kind is ops.SUBPATTERN:
            choices = _strings(value[-1])
        elif kind is ops.BRANCH:
            parts = [_strings(part) for part in value[1]]
            choices = None if None in parts else set().union(*parts)
        elif kind is ops.MAX_REPEAT and value[1] == 1:
            choices = _strings(value[2])
            choices = choices and choices | ({""} if value[0] == 0 else set())
        elif kind in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
            choices = {""}
        else:
            choices = None
        if choices is None or len(found) * len(choices) > _FOLLOWED:
            return None
        found = {a + b for a, b in product(found, choices)}
    return found


def _demand(items: list) -> Query:
    """The trigrams that every match of a parsed expression contains."""
    parts, run = [], []

    def close() -> None:
        if run:
            strings = _strings(run)
            # The index holds bytes, so letters beyond ASCII demand nothing.
            parts.append(_any_of([_all_of([s[k : k + 3] for k in range(len(s) - 2) if s[k : k + 3].isascii()]) for s in sorted(strings)]))
            run.clear()

    for item in items:
        if _strings([*run, item]) is not None:
            run.append(item)
            continue
        close()
        kind, value = item
        if _strings([item]) is not None:
            run.append(item)
        elif kind is ops.SUBPATTERN:
            parts.append(_demand(value[-1]))
        elif kind is ops.BRANCH:
            parts.append(_any_of([_demand(part) for part in value[1]]))
        elif kind is ops.MAX_REPEAT and value[0] > 0:
            parts.append(_demand(value[2]))
    close()
    return _all_of(parts)


def trigram_query(pattern: str) -> Query:
    """The trigram expression of a regular expression, in lower case."""
    return _demand(list(parser.parse(pattern)))


class TrigramIndex:
    """Which texts hold which trigrams; bytes count by their last six bits, so a posting may name a text too many."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        folded = (LOWER[data] & 63).astype(np.uint32)
        self.rows = len(bounds) - 1
        codes = folded[:-2] << 12 | folded[1:-1] << 6 | folded[2:]
        inside = np.repeat(np.arange(self.rows, dtype=np.uint32), np.diff(bounds))[: len(codes)]
        self.postings = np.sort(codes * _ROWS | inside)
        self.postings = self.postings[np.append(True, self.postings[1:] != self.postings[:-1])] if len(codes) else self.postings

    def holding(self, query: Query) -> np.ndarray:
        """A mask of the texts that satisfy a trigram expression."""
        if query is True:
            return np.ones(self.rows, bool)
        if isinstance(query, tuple):
            masks = [self.holding(part) for part in query[1]]
            return (np.logical_and if query[0] == "and" else np.logical_or).reduce(masks)
        a, b, c = (ord(x) & 63 for x in query)
        start = (a << 12 | b << 6 | c) * _ROWS
        first = np.searchsorted(self.postings, np.uint32(start), "left")
        last = np.searchsorted(self.postings, np.uint32(start + _ROWS - 1), "right")
        mask = np.zeros(self.rows, bool)
        mask[self.postings[first:last] & (_ROWS - 1)] = True
        return mask


def matches(texts: list[str | None], index: TrigramIndex, rules: tuple[Rule, ...]) -> list[list[tuple[str, int, int]]]:
    """For every text its secrets (kind, start, end), by start and then in the order of the rules."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, rule in enumerate(rules):
        expression = re.compile(rule.pattern)
        for row in np.flatnonzero(index.holding(trigram_query(rule.pattern))).tolist():
            for match in expression.finditer(texts[row] or ""):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    found[row].append((match.start(), number, match.end()))
    return [[(rules[number].kind, start, end) for start, number, end in sorted(row)] for row in found]


def masked(text: str, secrets: list[tuple[str, int, int]], mask: str) -> str:
    """The text with every secret replaced; secrets that overlap are replaced together."""
    parts, done = [], 0
    for _, start, end in secrets:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _scanned(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[tuple[pa.RecordBatch, list[str | None], list]]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            for start in range(0, piece.num_rows, _ROWS):
                part = piece.slice(start, _ROWS)
                texts = part.column("text").to_pylist()
                yield part, texts, matches(texts, TrigramIndex(*utf8(part.column("text"))), rules)


def find_secrets(documents: DataFrame, keep: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Where secrets lie in the texts of documents.

    Returns one row per document with the columns named in ``keep`` and
    ``secrets``, an array of kind, start and end (characters, end exclusive).
    A null or empty text has none; repeated rows each keep their result.
    """
    kind = {field.name: field.dataType.simpleString() for field in documents.schema.fields}
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, found in _scanned(batches, rules):
            rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in found]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(rows, pa.list_(span))], [*keep, "secrets"])

    schema = "".join(f"`{c}` {kind[c]}, " for c in keep) + "secrets array<struct<kind:string,start:bigint,end:bigint>>"
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def mask_secrets(documents: DataFrame, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, all columns, with every secret in ``text`` replaced by ``mask``; a null text stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, found in _scanned(batches, rules):
            clean = [masked(text, row, mask) if row else text for text, row in zip(texts, found, strict=True)]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(clean, part.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of assignments, access keys and hexadecimal keys, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    base = ["assign", "access", "hex"]
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of_kind(*base)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
