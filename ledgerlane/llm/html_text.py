"""Main text of web pages, block by block, from a recurrent labeller.

A page is read as its sequence of leaf blocks. Each block is a vector of its hashed tag path
(tags, classes and ids), its hashed words and a few statistics. An LSTM reads the sequence in
both directions, so every block is judged with the whole page in view.

The labeller is trained on the pages themselves. Blocks whose containers have telling names
teach it; the same texts are also put under other containers, in other places and with some
names left out, so that it learns layouts that the sample lacks and does not lean on names alone.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.quality import sigmoid

#: Pages that the labeller learns from, about.
TRAINING_PAGES = 300
PATH_SIZE, WORD_SIZE, STATISTICS = 96, 24, 6
INPUTS = PATH_SIZE + WORD_SIZE + STATISTICS
HIDDEN = 16

SILENT = {
    "head", "script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "button",
}
#: What may stand in a head; anything else begins the body, closed or not.
HEAD_PARTS = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that begin and end a block of text. All others, scripts and pictures among them, stand within one.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "optgroup", "option", "p", "pre", "search",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Containers that hold the article, and the parts of a page around or inside it that do not belong to it.
ARTICLE = ("article", "main", "div.content", "div.post", "div.entry-content", "div.article-body", "section.story", "div#main")
AROUND = (
    "nav", "header", "footer", "aside", "form", "menu", "div.nav", "ul.menu", "div.menu", "div.header", "div.footer",
    "div.sidebar", "div#sidebar", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.sponsored",
    "div.promo", "div.cookie", "div.cookie-notice", "div.notice", "div.consent", "div.popup", "div.modal", "div.alert",
    "div.comments", "section#comments", "ol.comment-list", "div.comment", "div.reply", "div.related", "div.share",
    "div.social", "div.newsletter", "div.subscribe", "div.login", "div.search", "div.breadcrumb", "div.widget",
    "div.pagination", "div.tags", "div.copyright", "div.disclaimer",
)

_SPACE = re.compile(r"[ \t-\r]+")
_NAME = re.compile(r"[a-z]+")


def names_of(container: str) -> list[str]:
    """The words in a tag with its classes and id, the tag itself marked as one."""
    tag, *rest = re.split(r"[.#]", container, maxsplit=1)
    return [f"<{tag}>", *(_NAME.findall(rest[0]) if rest else [])]


TELLING = {n for c in AROUND for n in names_of(c)} - {"<div>", "<section>", "<ul>", "<ol>", "list", "section"}


@dataclass
class Block:
    text: str
    names: frozenset[str]  # of all containers
    linked: float  # share of the text inside links


class BlockReader(HTMLParser):
    """Splits a page into leaf blocks; white space in a block is one space."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.parts: list[str] = []
        self.silent = self.links = self.linked = 0

    def names(self) -> frozenset[str]:
        return self.open[-1][1] if self.open else frozenset()

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
        if text:
            self.blocks.append(Block(text, self.names(), min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "wbr", "img"):
            self.end_head()
            self.parts.append(" " if tag == "br" else "")
            return
        if tag not in HEAD_PARTS and tag != "head":
            self.end_head()
        if tag in BLOCKS and not self.silent:
            self.end_block()
        if tag in VOID:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        about = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        self.open.append((tag, self.names() | {f"<{tag}>"} | set(_NAME.findall(about))))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        closed = [] if at is None else self.open[at:]
        if tag in BLOCKS and self.silent == sum(name in SILENT for name, _ in closed):
            self.end_block()
        if at is not None:
            for name, _ in closed:
                self.silent -= name in SILENT
                self.links -= name == "a"
            del self.open[at:]

    def end_head(self) -> None:
        """Close a head that is still open where the body begins."""
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_data(self, data: str) -> None:
        if self.silent and not data.isspace():
            self.end_head()
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def read_blocks(html: str | None) -> list[Block]:
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


@lru_cache(1 << 16)
def _slot(word: str, size: int) -> tuple[int, float]:
    h = zlib.crc32(word.encode("utf-8", "surrogatepass"))
    return h % size, 1.0 if h & (1 << 20) else -1.0


def vectors(blocks: Sequence[Block]) -> np.ndarray:
    """A row of ``INPUTS`` numbers for each block."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for i, b in enumerate(blocks):
        for name in b.names:
            k, sign = _slot(name, PATH_SIZE)
            out[i, k] += sign
        words = b.text.split(" ")
        for word in words:
            k, sign = _slot(word.lower(), WORD_SIZE)
            out[i, PATH_SIZE + k] += sign
        own = out[i, PATH_SIZE : PATH_SIZE + WORD_SIZE]
        own /= max(1.0, float(np.abs(own).sum()))
        ends = b.text[-1] in ".!?:;\""
        out[i, PATH_SIZE + WORD_SIZE :] = (np.log1p(len(words)) / 4, b.linked, ends, i == 0, i / len(blocks), len(blocks) < 5)
    return out


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.gates = [rng.normal(0, 0.1, (INPUTS + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for w in self.gates:
            w[-1, HIDDEN : 2 * HIDDEN] = 1  # remember at first
        self.out = rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)

    def _run(self, x: np.ndarray, mask: np.ndarray, way: int, training: bool = False) -> tuple[np.ndarray, list]:
        """States for each block (blocks x pages x HIDDEN), and what the way back needs when ``training``."""
        w, n = self.gates[way], x.shape[1]
        fed = x @ w[:INPUTS] + w[-1]
        h = c = np.zeros((n, HIDDEN), np.float32)
        states, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if way == 0 else range(len(x) - 1, -1, -1):
            z = fed[t] + h @ w[INPUTS:-1]
            i, f, o = np.split(sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            kept, m = c, mask[t][:, None]
            c = m * (f * c + i * g)
            squashed = np.tanh(c)
            if training:
                steps.append((t, h, kept, i, f, o, g, squashed))
            h = m * o * squashed
            states[t] = h
        return states, steps

    def likely(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """How likely each block belongs to the main text (blocks x pages)."""
        both = np.concatenate([self._run(x, mask, way)[0] for way in range(2)], axis=2)
        return sigmoid(both @ self.out[:-1] + self.out[-1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        runs = [self._run(x, mask, way, training=True) for way in range(2)]
        both = np.concatenate([r[0] for r in runs], axis=2)
        error = (sigmoid(both @ self.out[:-1] + self.out[-1]) - labels) * mask / mask.sum()
        grads = []
        for way, (_, steps) in enumerate(runs):
            w, grad = self.gates[way], np.zeros_like(self.gates[way])
            back = error[:, :, None] * self.out[way * HIDDEN : (way + 1) * HIDDEN]
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, squashed in reversed(steps):
                m = mask[t][:, None]
                dh = (dh + back[t]) * m
                dc = (dc + dh * o * (1 - squashed**2)) * m
                dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                grad[:INPUTS] += x[t].T @ dz
                grad[INPUTS:-1] += h.T @ dz
                grad[-1] += dz.sum(axis=0)
                dh, dc = dz @ w[INPUTS:-1].T, dc * f
            grads.append(grad)
        return [*grads, np.append(np.einsum("tn,tnh->h", error, both), error.sum())]

    def label(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page, given the vectors of its blocks, which ones are main text."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            n = max(1, min(64, 20_000 // len(pages[order[-1]])))
            group, order = order[-n:], order[:-n]
            x, mask = padded([pages[i] for i in group])
            found = self.likely(x, mask) >= 0.5
            for k, i in enumerate(group):
                out[i] = found[: len(pages[i]), k]
        return out


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages)), np.float32)
    for k, p in enumerate(pages):
        x[: len(p), k], mask[: len(p), k] = p, 1
    return x, mask


def is_around(block: Block) -> bool:
    """What the names of a block's containers say, for training."""
    return bool(block.names & TELLING)


def other_layout(main: Sequence[Block], texts: Sequence[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The main blocks of a page in a made-up layout, among other texts in parts around or inside it."""

    def dressed(b: Block, *containers: str) -> Block:
        names = {n for c in containers for n in names_of(c)}
        if rng.random() < 0.1:  # containers without telling names
            names = {n if n[0] == "<" and n[1:-1] not in AROUND else "<div>" for n in names}
        own = {n for n in b.names if n in ("<p>", "<li>", "<a>", "<b>", "<h1>", "<h2>", "<h3>", "<ul>")}
        return Block(b.text, frozenset({"<html>", "<body>"} | names | own), b.linked)

    def part(*inside: str) -> list[Block]:
        container = AROUND[rng.integers(len(AROUND))]
        return [dressed(texts[k], *inside, container) for k in rng.integers(0, len(texts), rng.integers(1, 7))]

    article = ARTICLE[rng.integers(len(ARTICLE))]
    before = [b for _ in range(rng.integers(0, 4)) for b in part()]
    after = [b for _ in range(rng.integers(0, 4)) for b in part()]
    own, labels = [], []
    for b in main:
        own.append(dressed(b, article))
        labels.append(True)
        if rng.random() < 0.05:
            inner = part(article)
            own += inner
            labels += [False] * len(inner)
    return [*before, *own, *after], [False] * len(before) + labels + [False] * len(after)


def fit(pages: Sequence[str], steps: int = 400, longest: int = 48) -> BlockLabeller:
    """Train on some pages. Stretches of ``longest`` blocks are enough for that."""
    rng, model = np.random.default_rng(1), BlockLabeller()
    read = [b for b in map(read_blocks, pages) if b]
    texts = [b for page in read for b in page]
    if not texts:
        return model
    examples = [(vectors(page), np.array([not is_around(b) for b in page])) for page in read]
    for page in read * 3:
        main = [b for b in page if not is_around(b)][:longest]
        blocks, labels = other_layout(main, texts, rng)
        if blocks:
            examples.append((vectors(blocks), np.array(labels)))
    weights = [*model.gates, model.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = []
        for k in rng.integers(0, len(examples), 32):
            at = rng.integers(0, max(1, len(examples[k][0]) - longest + 1))
            chosen.append((examples[k][0][at : at + longest], examples[k][1][at : at + longest]))
        x, mask = padded([c[0] for c in chosen])
        labels = np.zeros(mask.shape, np.float32)
        for k, c in enumerate(chosen):
            labels[: len(c[1]), k] = c[1]
        for w, g, a, b in zip(weights, model.gradients(x, mask, labels), first, second, strict=True):
            a += 0.1 * (g - a)
            b += 0.01 * (g**2 - b)
            w -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return model


def train(pages: DataFrame, most: int = TRAINING_PAGES) -> BlockLabeller:
    """Learn from about ``most`` of the pages (page_id, html)."""
    rows = pages.where("html IS NOT NULL").select("html")
    share = min(1.0, most / max(rows.count(), 1))
    draw = F.pmod(F.xxhash64("html", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    # The first million characters of a page teach as much as all of it, and keep the sample small.
    sample = rows.where(draw < share).select(F.substring("html", 1, 1 << 20).alias("html")).collect()
    return fit(sorted(r.html for r in sample))


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``pages`` with ``text``: the main blocks of ``html`` in order, joined by an empty line.

    Character references are decoded and white space in a block is one space. The text is empty
    for a null or empty page and for one without main text. Repeated pages each get the same text,
    and pages of any length are read whole. A column named text is replaced.
    """
    known = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        out = []
        for a in range(0, len(html), 256):
            read = [read_blocks(h) for h in html.iloc[a : a + 256]]
            for blocks, main in zip(read, known.value.label([vectors(b) for b in read]), strict=True):
                out.append("\n\n".join(b.text for b, m in zip(blocks, main, strict=True) if m))
        return pd.Series(out, dtype=object)

    return pages.withColumn("text", extract("html"))
