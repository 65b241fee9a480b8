"""The main text of web pages, by a recurrent network that labels every block of a page.

Each block is described by hashed vectors of the tag path that it stands in and
of its words, and by its length and share of links.  A bidirectional LSTM reads
a page's blocks in order, so that each is judged by the whole page around it,
and tells main text from menus, notices, adverts, forms, comments and the like.

Nobody labels pages by hand here.  The network learns from made pages, whose main
text is known: articles with all kinds of page furniture, laid out from passages of
a bounded sample of the pages at hand.  Names of elements are clues and no more.
Many made pages stand in elements with misleading names, such as a body of class
"has-sidebar", and some furniture has no telling name.  So names of elements that hold
most of the page's text are told apart from those of smaller ones.
"""

from __future__ import annotations

import random
import zlib
from dataclasses import dataclass
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_lists
from starmart.llm.page_blocks import Block, Element, blocks

#: Pages whose passages fill the made pages, and how many are made.
SAMPLE_PAGES, MADE_PAGES = 300, 1200
HIDDEN_UNITS = 12
#: Inputs for names of elements with over half of the page's text, for other names, and for words.
_WIDE, _NARROW, _WORDS = 96, 320, 32
_NAMES = _WIDE + _NARROW
_INPUTS = _NAMES + _WORDS + 4
_PAGES_AT_ONCE = 256
_PASSAGES, _PASSAGE_WORDS = 20, 150

#: What made pages put around articles: the tags and the class or id names of each kind of furniture.
FURNITURE = {
    "links": ("nav ul div section header", "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar "
                                           "related recommended share social tags links"),
    "notice": ("div section dialog header", "notice cookie consent alert popup modal banner newsletter promo header masthead"),
    "advert": ("div aside section", "ad ads advert advertisement sponsor sponsored promo banner"),
    "side": ("aside div section", "sidebar side widget related recommended"),
    "form": ("form div section", "search login signup subscribe newsletter contact form"),
    "comments": ("section div ol ul", "comments comment replies reply discussion respond responses"),
    "end": ("footer div section", "footer copyright legal disclaimer bottom"),
}
#: Tags that say by themselves what they hold.
_TELLING = frozenset("nav header footer aside form dialog".split())
_ARTICLE = "content post entry article story text body main".split()
_NEUTRAL = "row col container wrapper inner outer box site page layout left right top wide block".split()
_PHRASES = ("Home", "About us", "Contact", "Log in", "Sign up", "Search", "Menu", "Share this", "Read more", "Next", "Previous",
            "Privacy policy", "Terms of use", "All rights reserved", "Advertisement", "Related articles", "Leave a comment",
            "We use cookies to improve this site", "Subscribe to our newsletter", "Reply", "Posted by a reader")


def _names_of(page: list[Block]) -> dict[Element | None, np.ndarray]:
    """For each element around the blocks, the hashed names of its whole tag path."""
    held: dict[Element, int] = {}
    for block in page:
        element = block.element
        while element is not None and element not in held:
            held[element] = 0
            element = element.around
        if block.element is not None:
            held[block.element] += len(block.text)
    order = sorted(held, key=lambda element: element.depth)
    for element in reversed(order):
        if element.around is not None:
            held[element.around] += held[element]
    half = sum(len(block.text) for block in page) / 2
    rows: dict[Element | None, np.ndarray] = {None: np.zeros(_NAMES, np.uint8)}
    for element in order:
        row = rows[element] = rows[element.around].copy()
        for name in element.names:
            code = zlib.crc32(name.encode())
            row[code % _WIDE if held[element] > half else _WIDE + code % _NARROW] = 1
    return rows


def block_vectors(page: list[Block]) -> np.ndarray:
    """One row for each block of a page."""
    rows, names = np.zeros((len(page), _INPUTS), np.float32), _names_of(page)
    for row, block in zip(rows, page, strict=True):
        row[:_NAMES] = names[block.element]
        words = block.text.lower().split()
        codes = [zlib.crc32(word.encode("utf-8", "surrogatepass")) % _WORDS for word in words]
        counts = np.bincount(codes, minlength=_WORDS)
        row[_NAMES:_NAMES + _WORDS] = counts / max(1.0, float(counts @ counts) ** 0.5)
        row[-4:] = np.log1p(len(words)) / 4, block.linked, block.text[-1] in ".!?", 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM reading padded pages (time, page, input) in one direction."""

    def __init__(self, inputs: np.ndarray, recurrent: np.ndarray):
        self.inputs, self.recurrent = inputs, recurrent

    def read(self, x: np.ndarray, present: np.ndarray) -> np.ndarray:
        """The state after each block; padding leaves the state as it is."""
        projected, units = x @ self.inputs, HIDDEN_UNITS
        state = cell = np.zeros((x.shape[1], units), np.float32)
        self.trace, states = [], []
        for step, mask in zip(projected, present[:, :, None], strict=True):
            gates = step + state @ self.recurrent
            opened, new = _sigmoid(gates[:, :3 * units]), np.tanh(gates[:, 3 * units:])
            take, keep, show = opened[:, :units], opened[:, units:2 * units], opened[:, 2 * units:]
            after = keep * cell + take * new
            shown = np.tanh(after)
            self.trace.append((state, cell, take, keep, show, new, shown, mask))
            state, cell = np.where(mask, show * shown, state), np.where(mask, after, cell)
            states.append(state)
        return np.stack(states)

    def learn(self, x: np.ndarray, slopes: np.ndarray) -> list[np.ndarray]:
        """Slopes of both weight matrices, given those of the states."""
        down_state = down_cell = np.zeros_like(slopes[0])
        down_gates, recurrent = [], np.zeros_like(self.recurrent)
        for (state, cell, take, keep, show, new, shown, mask), slope in zip(reversed(self.trace), slopes[::-1], strict=True):
            total = slope + down_state
            here = total * mask
            inner = down_cell * mask + here * show * (1 - shown ** 2)
            gates = np.concatenate([inner * new * take * (1 - take), inner * cell * keep * (1 - keep),
                                    here * shown * show * (1 - show), inner * take * (1 - new ** 2)], axis=1)
            recurrent += state.T @ gates
            down_state = gates @ self.recurrent.T + total * ~mask
            down_cell = inner * keep + down_cell * ~mask
            down_gates.append(gates)
        flat = np.stack(down_gates[::-1]).reshape(-1, 4 * HIDDEN_UNITS)
        return [x.reshape(-1, x.shape[2]).T @ flat, recurrent]


@dataclass(frozen=True)
class BlockLabeller:
    """Weights of both directions and of the label."""

    weights: tuple[np.ndarray, ...]

    @staticmethod
    def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages side by side in one array, and which of its places hold a block."""
        longest = max(map(len, pages))
        x = np.zeros((longest, len(pages), _INPUTS), np.float32)
        for i, page in enumerate(pages):
            x[:len(page), i] = page
        return x, np.arange(longest)[:, None] < np.array([len(page) for page in pages])

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each block of each page, the chance that it is main text."""
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        chances = [np.zeros(0)] * len(pages)
        ahead, back = Direction(*self.weights[:2]), Direction(*self.weights[2:4])
        for start in range(0, len(order), _PAGES_AT_ONCE):
            part = order[start:start + _PAGES_AT_ONCE]
            x, present = self.padded([pages[i] for i in part])
            states = np.concatenate([ahead.read(x, present), back.read(x[::-1], present[::-1])[::-1]], axis=2)
            chance = _sigmoid(states @ self.weights[4][:-1] + self.weights[4][-1])
            for place, i in enumerate(part):
                chances[i] = chance[:len(pages[i]), place]
        return chances


def train(pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 260, seed: int = 1) -> BlockLabeller:
    """Fit to pages of block vectors and labels by gradient steps (Adam) on random small sets of pages."""
    rng, units = np.random.default_rng(seed), HIDDEN_UNITS
    weights = [rng.normal(0, 0.1, shape).astype(np.float32)
               for shape in ((_INPUTS, 4 * units), (units, 4 * units)) * 2] + [np.zeros(2 * units + 1, np.float32)]
    weights[4][:-1] = rng.normal(0, 0.1, 2 * units)
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = [pages[i] for i in rng.integers(0, len(pages), 48)]
        x, present = BlockLabeller.padded([page for page, _ in chosen])
        x[:, :, :_NAMES] *= rng.random((len(x), x.shape[1], 1)) > 0.04
        wanted = np.zeros(present.shape, np.float32)
        for i, (_, labels) in enumerate(chosen):
            wanted[:len(labels), i] = labels
        ahead, back = Direction(*weights[:2]), Direction(*weights[2:4])
        states = np.concatenate([ahead.read(x, present), back.read(x[::-1], present[::-1])[::-1]], axis=2)
        error = (_sigmoid(states @ weights[4][:-1] + weights[4][-1]) - wanted) * present / present.sum()
        slopes = error[:, :, None] * weights[4][:-1]
        found = [*ahead.learn(x, slopes[:, :, :units]), *back.learn(x[::-1], slopes[::-1, :, units:]),
                 np.append(np.einsum("tp,tpu->u", error, states), error.sum())]
        for w, g, v, s in zip(weights, found, speed, size, strict=True):
            v += 0.1 * (g - v)
            s += 0.01 * (g * g - s)
            w -= 0.03 * (1 - step / (steps + 1)) * (v / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return BlockLabeller(tuple(w.astype(np.float32) for w in weights))


class PageMaker:
    """Lays out pages whose main text is known, filled with passages of real ones."""

    def __init__(self, texts: list[str], seed: int = 7):
        self.texts = [text.split() for text in texts]
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        """Some words in a row."""
        some = self.rng.choice(self.texts)
        start = self.rng.randrange(len(some))
        return escape(" ".join((some[start:] + some)[:self.rng.randint(low, high)]))

    def prose(self, low: int, high: int) -> str:
        """A paragraph, most often with a full stop."""
        return self.words(low, high).rstrip(".,") + ("." if self.rng.random() < 0.85 else "")

    def label(self) -> str:
        """A short text as on menus and buttons."""
        return self.rng.choice(_PHRASES) if self.rng.random() < 0.5 else self.words(1, 4)

    def element(self, tag: str, names: list[str], inner: str) -> str:
        """``inner`` in an element whose class or id holds ``names``, often beside others."""
        names = names + self.rng.sample(_NEUTRAL, self.rng.choice((0, 0, 1, 2)))
        self.rng.shuffle(names)
        given = f' {self.rng.choice(("class", "class", "id"))}="{self.rng.choice("- ").join(names)}"' if names else ""
        return f"<{tag}{given}>{inner}</{tag}>"

    def furniture(self, kind: str) -> str:
        """One piece of page furniture."""
        rng = self.rng
        tags, names = (part.split() for part in FURNITURE[kind])
        tag, links = rng.choice(tags), [f'<a href="#">{self.label()}</a>' for _ in range(rng.randint(1, 8))]
        if kind == "links":
            inner = "".join(f"<li>{link}</li>" for link in links) if rng.random() < 0.7 else " ".join(links)
        elif kind == "comments":
            inner = f"<h3>{self.label()}</h3>" * (rng.random() < 0.4)
            for _ in range(rng.choice((1, 1, 2, 4, 8))):
                said = f"<b>{self.words(1, 2)}</b>" * (rng.random() < 0.4) + f"<p>{self.prose(1, rng.choice((5, 60)))}</p>"
                inner += said if rng.random() < 0.4 else self.element(
                    "li" if tag in ("ol", "ul") else "div", ["comment"] * (rng.random() < 0.7), said)
        elif kind == "form":
            inner = "".join(f"<label>{self.label()}</label><input>" for _ in links[:3]) + f"<button>{self.label()}</button>"
        elif kind == "side":
            inner = f"<h3>{self.label()}</h3>" + (f"<p>{self.prose(5, 50)}</p>" if rng.random() < 0.5 else
                                                  "".join(f"<p>{link}</p>" for link in links))
        else:
            inner = self.prose(2, 40) if rng.random() < 0.5 else f"<p>{self.prose(2, 30)}</p>" * rng.randint(1, 2)
        # Only links can be told from an article without any name.
        named = rng.random() < (0.3 if tag in _TELLING else 0.8 if kind == "links" else 1)
        return self.element(tag, [rng.choice(names)] if named else [], inner)

    def article(self) -> list[tuple[str, bool]]:
        """Parts of an article, a few of them furniture between its paragraphs."""
        rng = self.rng
        title = f"<h1>{self.words(1, 12)}</h1>"
        parts = [(f"<header>{title}</header>" if rng.random() < 0.2 else title, True)] * (rng.random() < 0.8)
        for _ in range(rng.choice((1, 2, 3, 5, 8, 12, 25))):
            if rng.random() < 0.04:
                parts.append((self.furniture(rng.choice(("advert", "side", "links", "notice"))), False))
            tag = rng.choice("p p p p p p p p li h2 blockquote td figcaption pre div".split())
            text = self.words(1, 8) if tag == "h2" else self.prose(1, rng.choice((10, 60, 150)))
            if rng.random() < 0.2:
                text = f'{text} <a href="#">{self.words(1, 5)}</a> {self.prose(1, 20)}'
            parts.append((f"<{tag}>{text}</{tag}>", True))
        return parts

    def misleading(self) -> str:
        """The start tag of an element around most of a page, named for a part that it may not even hold."""
        rng = self.rng
        if rng.random() < 0.15:
            return '<form action="/">'
        names = [rng.choice(("has", "no", "with", "fixed", "single", "page")) + rng.choice("- _")
                 + rng.choice(FURNITURE[rng.choice(list(FURNITURE))][1].split()) for _ in range(rng.randint(1, 3))]
        return f'<{rng.choice(("div", "div", "section", "main"))} class="{" ".join(names + rng.sample(_NEUTRAL, 1))}">'

    def page(self) -> tuple[str, np.ndarray]:
        """A page, and for each of its blocks whether it is main text."""
        rng = self.rng
        before = [(self.furniture(rng.choice(("links", "links", "notice", "advert", "form", "side"))), False)
                  for _ in range(rng.randint(0, 4))]
        after = [(self.furniture(rng.choice(("comments", "comments", "end", "end", "side", "links", "advert", "form"))), False)
                 for _ in range(rng.randint(0, 5))]
        body: list[tuple[str, bool]] = []
        if rng.random() < 0.95:
            tag = rng.choice(("article", "article", "main", "div", "div", "section"))
            names = f' class="{rng.choice(_ARTICLE)}"' if rng.random() < 0.6 else ""
            body = [(f"<{tag}{names}>", False), *self.article(), (f"</{tag}>", False)]
            if rng.random() < 0.3:
                body = [(self.misleading(), False), *body]
        parts = [*before, *body, *after]
        if body and rng.random() < 0.5:
            parts = [(self.misleading(), False), *parts]
        labels = [main for part, main in parts for _ in blocks(part)]
        return f"<html><body>{''.join(part for part, _ in parts)}</body></html>", np.array(labels, bool)


def passages(pages: DataFrame, html: str = "html", limit: int = SAMPLE_PAGES) -> list[str]:
    """Up to 20 passages of up to 150 words from each of at most ``limit`` different pages, chosen by their hash."""
    def cut(column: pa.Array) -> pa.Array:
        found = []
        for page in (page for part in text_lists(column) for page in map(blocks, part)):
            texts = [words[:_PASSAGE_WORDS] for block in page if block.linked < 0.5 and len(words := block.text.split()) > 7]
            found.append([" ".join(words) for words in texts[::len(texts) // _PASSAGES + 1]])
        return pa.array(found, pa.list_(pa.string()))

    keyed = pages.select(F.xxhash64(html).alias("key"), F.col(html).alias("html")).where("html is not null")
    last = keyed.select("key").distinct().orderBy("key").limit(limit).agg(F.max("key")).first()[0]
    chosen = keyed.where(F.col("key") <= F.lit(last)).dropDuplicates(["key"])
    texts = F.arrow_udf(cut, "array<string>")("html")
    return [text for row in sorted(chosen.select("key", texts).collect()) for text in row[1]]


def fit(pages: DataFrame, html: str = "html", limit: int = SAMPLE_PAGES) -> BlockLabeller:
    """Learn from pages made of passages from at most ``limit`` of the pages."""
    maker = PageMaker(passages(pages, html, limit) or ["A line of text to lay out pages with."])
    lessons = []
    for _ in range(MADE_PAGES):
        page, labels = maker.page()
        if len(labels):
            lessons.append((block_vectors(blocks(page)), labels))
    return train(lessons)


def extract_text(pages: DataFrame, model: BlockLabeller, page_id: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text joins all blocks labelled as main text by single spaces.  NULL and
    empty pages, and pages without main text, give an empty text.
    """
    def extract(column: pa.Array) -> pa.Array:
        texts: list[str] = []
        for part in text_lists(column):
            cut = [blocks(one) for one in part]
            chances = model.label([block_vectors(page) for page in cut])
            texts += [" ".join(block.text for block, chance in zip(page, own, strict=True) if chance >= 0.5)
                      for page, own in zip(cut, chances, strict=True)]
        return pa.array(texts, pa.string())

    text = F.arrow_udf(extract, "string").asNondeterministic()(F.col(html))
    return (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
