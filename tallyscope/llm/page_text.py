"""The main text of web pages: a linear-chain conditional random field over the leaf blocks of a page.

A page is read as a row of text blocks.  Each block is described by the elements
it lies in (their names and the words of their class, id and role) and by its
text (length, share of links, ending).  The model weighs these together with
the label of the block before, main text or not, and Viterbi decoding finds the
best labels for the whole page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyscope.llm.page_examples import labelled_pages
from tallyscope.llm.text_arrays import pieces
from tallyscope.sources.tables import read_table

#: Elements of formulas.
MATH = frozenset(
    "math maction maligngroup malignmark menclose merror mfenced mfrac mglyph mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace"
    " msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics annotation annotation-xml".split()
)
#: Elements that run on within a line of text; all others begin and end a block.
INLINE = MATH | frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content, and elements whose content is no text of the page.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title svg iframe object canvas".split())
#: Elements that a new one of the same kind, or the end of their parent, closes.
OPTIONAL_END = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    around: frozenset[str]
    linked: float


class _Blocks(HTMLParser):
    """Collects the blocks of a page; broken markup is read as far as it makes sense."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.hidden = self.links = 0
        self.around: frozenset[str] = frozenset()
        self.parts: list[str] = []
        self.link_parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            linked = len(" ".join("".join(self.link_parts).split())) / len(text)
            self.found.append(Block(text, self.around, linked))
        self.parts, self.link_parts = [], []

    def _close(self, at: int) -> None:
        for name, _ in self.open[at:]:
            self.hidden -= name in UNSEEN
            self.links -= name == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.hidden and tag == "body":
                self._close(1)
            closes = OPTIONAL_END.get(tag, {"p"} if tag not in EMPTY else ())
            if self.open[-1][0] in closes or any(name in closes for name, _ in self.open[-6:]):
                for at in range(len(self.open) - 1, 0, -1):
                    name = self.open[at][0]
                    if name in closes:
                        self._close(at)
                        break
                    if name not in INLINE and name not in OPTIONAL_END:
                        break
        if tag in EMPTY:
            return
        words = {tag}
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                words.update("." + word for word in _WORD.findall(value.lower()))
        above = self.open[-1][1]
        self.open.append((tag, above if words <= above else above | words))
        self.hidden += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if not self.parts:
            self.around = self.open[-1][1]
        self.parts.append(data)
        if self.links:
            self.link_parts.append(data)


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space evened out."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def features(block: Block) -> list[str]:
    """What the model knows of a block."""
    text = block.text
    return [
        *block.around,
        f"length {min(len(text).bit_length(), 10)}",
        f"linked {round(4 * min(block.linked, 1))}",
        "sentence" if text[-1] in ".!?:…\"”»" else "no sentence",
        "©" if "©" in text else "no ©",
    ]


@dataclass
class PageModel:
    """What each feature speaks for main text, and what a label (row) says about the next (column)."""

    weights: dict[str, float]
    follows: np.ndarray

    def main_text(self, html: str) -> str:
        """The blocks labelled as main text, joined by single spaces."""
        blocks = read_blocks(html)
        if not blocks:
            return ""
        (stay, enter), (leave, keep) = self.follows.tolist()
        known, other, main, steps = {}, 0.0, 0.0, []
        for at, block in enumerate(blocks):
            around = known.get(block.around)
            if around is None:
                around = known[block.around] = sum(self.weights.get(f, 0.0) for f in block.around)
            score = around + sum(self.weights.get(f, 0.0) for f in features(block)[len(block.around) :])
            if at:
                from_main = other + stay < main + leave, other + enter < main + keep
                other, main = max(other + stay, main + leave), max(other + enter, main + keep)
                steps.append(from_main)
            main += score
        label = other < main
        chosen = [blocks[-1].text] if label else []
        for block, from_main in zip(reversed(blocks[:-1]), reversed(steps), strict=True):
            label = from_main[label]
            if label:
                chosen.append(block.text)
        return " ".join(reversed(chosen))


def learn_extraction(pages: list[tuple[str, list[str]]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> PageModel:
    """Fit the random field to labelled pages by its likelihood, computed forwards and backwards over all pages at once.

    A labelled page is its HTML and the texts of its main blocks, in order.
    """
    rows, targets = [], []
    for html, main in pages:
        blocks, labels, at = read_blocks(html), [], 0
        for block in blocks:
            labels.append(at < len(main) and block.text == " ".join(main[at].split()))
            at += labels[-1]
        rows.append([features(block) for block in blocks])
        targets.append(labels)
    names = {name: k for k, name in enumerate(sorted({f for row in rows for block in row for f in block}))}
    length = max(map(len, rows))
    present = np.zeros((len(rows), length, len(names)), np.float32)
    inside, target = np.zeros((len(rows), length), bool), np.zeros((len(rows), length), np.int64)
    for r, (row, labels) in enumerate(zip(rows, targets, strict=True)):
        inside[r, : len(row)], target[r, : len(row)] = True, labels
        for at, block in enumerate(row):
            present[r, at, [names[f] for f in block]] = 1
    present, every = present.reshape(-1, len(names)), np.arange(len(rows))
    pairs = inside[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (target[:, :-1][pairs], target[:, 1:][pairs]), 1)
    weights, follows = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros_like(weights), np.zeros_like(follows)]
    squares = [np.zeros_like(weights), np.zeros_like(follows)]
    add = np.logaddexp
    for step in range(1, steps + 1):
        scores = np.zeros((len(rows), length, 2))
        scores[..., 1] = (present @ weights.astype(np.float32)).reshape(len(rows), length)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for at in range(1, length):
            moved = forward[:, at - 1, :, None] + follows
            forward[:, at] = np.where(inside[:, at, None], add(moved[:, 0], moved[:, 1]) + scores[:, at], forward[:, at - 1])
        for at in range(length - 2, -1, -1):
            moved = follows + (scores[:, at + 1] + backward[:, at + 1])[:, None]
            backward[:, at] = np.where(inside[:, at + 1, None], add(moved[..., 0], moved[..., 1]), 0)
        total = add(forward[every, -1, 0], forward[every, -1, 1])[:, None]
        main = np.where(inside, np.exp(forward[..., 1] + backward[..., 1] - total), 0)
        both = np.exp(forward[:, :-1, :, None] + follows + (scores + backward)[:, 1:, None] - total[..., None, None])
        gradients = [present.T @ (target - main).reshape(-1) / len(rows) - decay * weights, (seen - both[pairs].sum(axis=0)) / len(rows) - decay * follows]
        for p, g, m, s in zip((weights, follows), gradients, moments, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return PageModel(dict(zip(names, weights.tolist(), strict=True)), follows)


def extract_text(pages: DataFrame, model: PageModel, keep: list[str]) -> DataFrame:
    """The main text of every whole page.

    Reads ``html``; returns the columns named in ``keep`` and ``text``, empty for
    a null or empty page or one without main text.  Repeated rows each keep
    their result.
    """
    kind = {field.name: field.dataType.simpleString() for field in pages.schema.fields}
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "html"):
                texts = [shared.value.main_text(html or "") for html in piece.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, "text"])

    return pages.select(*dict.fromkeys([*keep, "html"])).mapInArrow(run, "".join(f"`{c}` {kind[c]}, " for c in keep) + "text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = extract_text(read_table(spark, data_dir, "pages"), learn_extraction(labelled_pages()), ["page_id", "url"])
    return found.selectExpr("page_id", "url", "text", "cast(char_length(text) AS bigint) AS n_chars")
