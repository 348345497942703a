"""Main text of web pages by a linear-chain conditional random field over DOM leaf blocks.

A page is cut into blocks of text between block-level tags. Features of a block are the
tags around it, the words in their class and id, and the shape of its text. The model is
trained on labelled pages, and the most likely labels of all blocks of a page together
are found with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.llm.frames import pick
from clinical_lake.llm.labelled_pages import labelled_pages

HIDDEN = frozenset("head script style template noscript svg iframe object select textarea".split())
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title html".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
COMMENT = re.compile("(?s)<!--(?:-?>|.*?(?:--!?>|$))")  # one without an end reaches to the end of the page
TEXTS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])


class Block(NamedTuple):
    text: str
    features: frozenset[str]
    is_main: bool  # as labelled; False on pages without labels


class _Open(NamedTuple):
    """An element whose end has not been seen."""

    tag: str
    features: frozenset[str]
    is_main: bool
    block: int  # place among the open elements of the innermost one that is not inline, itself included; -1 without one


class _BlockParser(HTMLParser):
    """Collects the blocks of a page, closing tags that the page leaves open.

    What is open is also counted, so that a tag or a block costs the same however many
    elements a page leaves open. Of class and id words only `known` ones are kept.
    """

    def __init__(self, known: Container[str] | None) -> None:
        super().__init__(convert_charrefs=True)
        self.known = known
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.tags: Counter[str] = Counter()
        self.around: Counter[str] = Counter()
        self.hidden = self.main = 0
        self.text: list[str] = []
        self.linked = 0

    def parse_comment(self, i: int, report: bool = True) -> int:
        return COMMENT.match(self.rawdata, i).end()

    def parse_html_declaration(self, i: int) -> int:
        return self._after_tag(i)

    def parse_pi(self, i: int) -> int:
        return self._after_tag(i)

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return end if end >= 0 else self._after_tag(i)

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return end if end >= 0 or self.cdata_elem else self._after_tag(i)

    def _after_tag(self, i: int) -> int:
        """Where the markup that begins at `i` ends: behind the next ">", or with the page."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag not in HEAD_PARTS:
            self._close_head(anywhere=tag == "body")
        if tag not in INLINE:
            self._end_block()
            if tag != "br":
                self._close_before(tag)
        if tag in VOID:
            return
        named = dict(attrs)
        words = re.findall("[a-z]+", f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}".lower())
        features = {f"name={w}" for w in words} | {f"in={tag}"}
        if self.known is not None:
            features = {f for f in features if f in self.known}
        block = len(self.open) if tag not in INLINE else self.open[-1].block if self.open else -1
        self.open.append(_Open(tag, frozenset(features), "data-main" in named, block))
        self.tags[tag] += 1
        for feature in features:
            self.around[feature] += 1
        self.hidden += tag in HIDDEN
        self.main += "data-main" in named

    def _close_head(self, anywhere: bool = False) -> None:
        """A head without an end tag ends where something begins that cannot stand in it; `anywhere`: also inside its parts."""
        if self.open and (anywhere or self.open[-1].tag == "head"):
            self._close("head")

    def _close_before(self, tag: str) -> None:
        """A paragraph ends where the next block begins, an item where its sibling begins."""
        block = self.open[-1].block if self.open else -1
        if block >= 0 and self.open[block].tag in {"p", tag} & CLOSED_BY_NEXT:
            self._pop_to(block)

    def _close(self, tag: str) -> None:
        """End the innermost open element of this name, if any, with all inside it."""
        if self.tags[tag]:
            i = len(self.open) - 1
            while self.open[i].tag != tag:
                i -= 1
            self._pop_to(i)

    def _pop_to(self, i: int) -> None:
        for element in self.open[i:]:
            self.tags[element.tag] -= 1
            self.hidden -= element.tag in HIDDEN
            self.main -= element.is_main
            for feature in element.features:
                self.around[feature] -= 1
                if not self.around[feature]:
                    del self.around[feature]
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self._close_head()
        if not self.hidden:
            self.text.append(data)
            if self.tags["a"]:
                self.linked += len(data)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, frozenset(self.around) | _shape(text, self.linked), self.main > 0))
        self.text, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self._end_block()


def _shape(text: str, linked: int) -> set[str]:
    words = text.count(" ") + 1
    return {
        "any",
        f"words={min(4, words.bit_length() // 2)}",
        f"linked={round(2 * min(1.0, linked / len(text)))}",
        f"sentence={text[-1] in '.!?'}",
        f"copyright={'©' in text}",
    }


def blocks_of(html: str, known: Container[str] | None = None) -> list[Block]:
    """The text blocks of a page in order; hidden elements and comments have none.

    With `known`, words in class and id and tags that are not in it give no features.
    """
    parser = _BlockParser(known)
    parser.feed(html)
    parser.close()
    return parser.blocks


class MainTextModel(NamedTuple):
    """Weights for "main" against "other", and for keeping the label of the block before."""

    weights: dict[str, float]
    moves: list[list[float]]  # [label before][label]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of all blocks together."""
        if not blocks:
            return []
        best = [0.0, 0.0]
        came_from = []
        for i, block in enumerate(blocks):
            gain = sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                steps = [[best[a] + self.moves[a][b] for a in (0, 1)] for b in (0, 1)]
                came_from.append([int(s[1] > s[0]) for s in steps])
                best = [max(s) for s in steps]
            best[1] += gain
        label = int(best[1] > best[0])
        labels = [label]
        for step in reversed(came_from):
            label = step[label]
            labels.append(label)
        return [bool(x) for x in reversed(labels)]


def train(pages: list[list[Block]], rounds: int = 300, penalty: float = 0.003) -> MainTextModel:
    """Fit the model to labelled blocks by gradient ascent on the penalised likelihood of whole pages."""
    names = sorted({f for page in pages for block in page for f in block.features})
    column = {name: i for i, name in enumerate(names)}
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, len(names)))
    y = np.zeros((len(pages), longest), int)
    real = np.zeros((len(pages), longest), bool)
    for p, page in enumerate(pages):
        for t, block in enumerate(page):
            x[p, t, [column[f] for f in block.features]] = 1
            y[p, t], real[p, t] = block.is_main, True
    pairs = real[:, 1:]
    seen_moves = np.array([[np.sum(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    theta = np.zeros(len(names) + 4)
    speed = np.zeros_like(theta)
    for _ in range(rounds):
        moves = theta[-4:].reshape(2, 2)
        is_main, expected_moves = _marginals(x @ theta[:-4], moves, real)
        slope = np.r_[np.einsum("pt,ptf->f", (y - is_main) * real, x), (seen_moves - expected_moves).ravel()] / len(pages)
        slope -= penalty * theta
        speed += slope * slope
        theta += 0.3 * slope / np.sqrt(speed + 1e-12)
    return MainTextModel(dict(zip(names, theta[:-4].tolist())), theta[-4:].reshape(2, 2).tolist())


def _marginals(gain: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "main" for each block, and expected number of moves between labels, by forward-backward."""
    n, longest = gain.shape
    emit = np.stack([np.zeros_like(gain), gain], axis=2) * real[:, :, None]
    ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
    ahead[:, 0] = emit[:, 0]
    for t in range(1, longest):
        step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + emit[:, t]
        ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
    for t in range(longest - 2, -1, -1):
        step = np.logaddexp.reduce(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        behind[:, t] = np.where(real[:, t + 1, None], step, 0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    main = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
    joint = ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - total[:, None, None, None]
    return main, (np.exp(np.minimum(joint, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))


@lru_cache(1)
def default_model() -> MainTextModel:
    """The model trained on the labelled pages of this package."""
    return train([blocks_of(page) for page in labelled_pages()])


def main_text(html: str, model: MainTextModel) -> str:
    """Main blocks of a page in order, joined by one space; empty if there are none."""
    blocks = blocks_of(html, model.weights)
    return " ".join(b.text for b, keep in zip(blocks, model.label(blocks)) if keep)


def _extract_batches(model: MainTextModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], schema=TEXTS)

    return run


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """(page_id, url, text) for each row of `pages` (page_id, url, html).

    A null or empty page has an empty text, as has a page without main blocks. White
    space inside a block becomes one space. Repeated rows are treated one by one.
    """
    html = pick(pages, "page_id", "url", "html").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html")
    )
    return html.mapInArrow(_extract_batches(model or default_model()), "page_id long, url string, text string")
