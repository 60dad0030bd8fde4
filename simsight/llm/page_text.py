"""Main text of web pages: a recurrent network labels every text block with the whole page in view.

A page is a sequence of text blocks. Each block becomes a vector of the tags,
classes and ids around it, its words, and a few measures, such as the share of
the page's text in the same element; all names are hashed. A bidirectional LSTM
reads the sequence both ways and gives each block its chance of being article
text. The network is trained on pages that are put together here from common
page parts, whose labels are thus known. Two thirds of them have missing, unknown or
misleading class names, so text, links and neighbours count as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import TypeVar
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.llm.html_blocks import Block, blocks_of
from simsight.llm.texts import U64, fingerprints, read_table

T = TypeVar("T")

PATH_SIZE, WORD_SIZE, MEASURES = 512, 128, 9
INPUTS = PATH_SIZE + WORD_SIZE + MEASURES
HIDDEN = 24
TRAINING_PAGES, EPOCHS, BATCH = 5_000, 5, 40
SEED = 11
# Blocks that one step of labelling holds, padding included.
BATCH_BLOCKS = 20_000


@lru_cache(50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        number = crc32(name.encode())
        out[[number % PATH_SIZE, number // PATH_SIZE % PATH_SIZE]] = 1  # two places, as an unknown name may share one with a known name
    return out


def _holders(path: tuple[str, ...]) -> list[tuple[str, ...]]:
    """The paths of the four elements around the innermost one, nearest first."""
    starts = [i for i, name in enumerate(path) if name[0] != "."]
    return [path[:at] for at in starts[:-5:-1]]


def _shares(found: list[Block]) -> np.ndarray:
    """For each block, the shares of the page's unlinked text in the element around it and in the next one out, and whether the block before has the same."""
    own: dict[tuple[str, ...], float] = {}
    for b in found:
        own[b.path] = own.get(b.path, 0) + len(b.text) * (1 - b.linked)
    holders = {path: _holders(path) for path in own}
    within: dict[tuple[str, ...], float] = {}
    for path, size in own.items():
        for holder in holders[path]:
            within[holder] = within.get(holder, 0) + size
    total = sum(own.values()) or 1
    shares = {path: [within[h] / total for h in (of_path + [()] * 2)[:2] if h in within] for path, of_path in holders.items()}
    out = np.ones((len(found), 3), np.float32)
    before = None
    for row, b in zip(out, found):
        row[: len(shares[b.path])] = shares[b.path]
        holder = holders[b.path][:1]
        row[2] = holder == before
        before = holder
    return out


def vectors(found: list[Block]) -> np.ndarray:
    """One input vector for each block."""
    out = np.zeros((len(found), INPUTS), np.float32)
    out[:, -3:] = _shares(found)
    for start in range(0, len(found), BATCH_BLOCKS):
        part = found[start : start + BATCH_BLOCKS]
        words = [b.text.lower().encode().split() for b in part]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        buckets = (fingerprints([w.strip(b".,;:!?()") for of_block in words for w in of_block]) % U64(WORD_SIZE)).astype(np.int64)
        counts = np.bincount(np.repeat(np.arange(len(part)), lengths) * WORD_SIZE + buckets, minlength=len(part) * WORD_SIZE)
        rows = out[start : start + len(part)]
        rows[:, :PATH_SIZE] = [_path_vector(b.path) for b in part]
        rows[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.sqrt(counts.reshape(len(part), WORD_SIZE) / np.maximum(lengths, 1)[:, None])
        rows[:, PATH_SIZE + WORD_SIZE : -3] = [
            (np.log1p(n) / 5, b.linked, min(1.0, 10 * sum(map(b.text.count, ".,;!?")) / len(b.text)), b.text[-1] in ".!?", n < 4, (start + i) / len(found))
            for i, (b, n) in enumerate(zip(part, lengths))
        ]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence of a (steps, pages, size) array backwards, its padding still behind it."""
    steps = np.arange(len(x))[:, None]
    at = np.where(steps < lengths, lengths - 1 - steps, steps)
    return x[at, np.arange(x.shape[1])]


class Lstm:
    """One direction. Weights are (inputs + hidden + 1, 4 * hidden): input, forget and output gates, then the new content."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def forward(self, x: np.ndarray) -> np.ndarray:
        into, back, bias = np.split(self.weights, [INPUTS, INPUTS + HIDDEN])
        steps, pages = x.shape[:2]
        given = x @ into + bias
        hidden = np.zeros((steps + 1, pages, HIDDEN), np.float32)
        cell = np.zeros_like(hidden)
        gates = np.empty((steps, pages, 4 * HIDDEN), np.float32)
        for t in range(steps):
            z = given[t] + hidden[t] @ back
            z[:, : 3 * HIDDEN] = _sigmoid(z[:, : 3 * HIDDEN])
            z[:, 3 * HIDDEN :] = np.tanh(z[:, 3 * HIDDEN :])
            i, f, o, g = np.split(z, 4, axis=1)
            cell[t + 1] = f * cell[t] + i * g
            hidden[t + 1] = o * np.tanh(cell[t + 1])
            gates[t] = z
        self.trace = x, hidden, cell, gates
        return hidden[1:]

    def backward(self, d_hidden: np.ndarray) -> np.ndarray:
        """The gradient of the weights, from that of the hidden states."""
        x, hidden, cell, gates = self.trace
        back = self.weights[INPUTS : INPUTS + HIDDEN]
        d_z = np.empty_like(gates)
        d_next, d_cell = np.zeros_like(hidden[0]), np.zeros_like(cell[0])
        for t in reversed(range(len(x))):
            i, f, o, g = np.split(gates[t], 4, axis=1)
            d_h, squashed = d_hidden[t] + d_next, np.tanh(cell[t + 1])
            d_cell = d_cell + d_h * o * (1 - squashed**2)
            d_z[t] = np.hstack([d_cell * g * i * (1 - i), d_cell * cell[t] * f * (1 - f), d_h * squashed * o * (1 - o), d_cell * i * (1 - g**2)])
            d_next, d_cell = d_z[t] @ back.T, d_cell * f
        flat = d_z.reshape(-1, 4 * HIDDEN)
        return np.vstack([x.reshape(-1, INPUTS).T @ flat, hidden[:-1].reshape(-1, HIDDEN).T @ flat, flat.sum(0, keepdims=True)])


class Labeller:
    """Both directions and the output weights (2 * hidden + 1)."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights

    def _run(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        self.forth, self.back = Lstm(self.weights[0]), Lstm(self.weights[1])
        self.states = np.concatenate([self.forth.forward(x), _reversed(self.back.forward(_reversed(x, lengths)), lengths)], axis=2)
        return _sigmoid(self.states @ self.weights[2][:-1] + self.weights[2][-1])

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all real blocks."""
        real = np.arange(len(x))[:, None] < lengths
        error = ((self._run(x, lengths) - labels) * real / real.sum()).astype(np.float32)
        d_states = error[..., None] * self.weights[2][:-1]
        out = np.append(np.einsum("tph,tp->h", self.states, error), error.sum())
        return [self.forth.backward(d_states[..., :HIDDEN]), self.back.backward(_reversed(d_states[..., HIDDEN:], lengths)), out]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Each block's chance of being main text."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: -len(pages[i]))
        while order:
            count = max(1, BATCH_BLOCKS // len(pages[order[0]]))
            part, order = order[:count], order[count:]
            x, lengths = padded([vectors(pages[i]) for i in part])
            chances = self._run(x, lengths)
            for column, i in enumerate(part):
                out[i] = chances[: lengths[column], column]
        return out


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sequences side by side as (steps, pages, size), and their lengths."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    x = np.zeros((lengths.max(), len(sequences), *sequences[0].shape[1:]), np.float32)
    for i, sequence in enumerate(sequences):
        x[: len(sequence), i] = sequence
    return x, lengths


# Parts that training pages are made of: elements that hold article text, and parts that don't belong to it.
ARTICLE_HOLDERS = """article|main|main article|div.content|div.post|div.entry-content|div.article-body|div.story|section.article|div#main|div#content|article.post
div.container article|div.page main|div.wrapper div.text""".replace("\n", "|").split("|")
ARTICLE_PARTS = "h1 h2 h3 p p p p p p p p p blockquote pre ul/li ol/li figure/figcaption table/tr/td section/p div/p div header/h1 header/h2".split()
OTHER_PARTS = """nav/ul/li/a nav/a div.menu/ul/li/a ul.nav/li/a div.navbar/a header/div header.site-header/p header.header/a footer/p footer footer/div
footer.footer/ul/li/a div.footer/p div#footer/p aside/p aside/ul/li/a aside.sidebar/p div.sidebar/p div#sidebar/ul/li/a div.widget/p div.ad div.ad/p
div.ads/p div.advert/p div.advertisement div.sponsored/p div.promo/p div.banner/p aside.ad/p section.ads/p div.cookie-notice/p div.cookie-banner div.notice/p
div.notice div.consent/p div.alert div.popup/p div.modal/p div.newsletter/p form/p form/div form form/fieldset/p form.search/div div.subscribe/p div.login/form/p
section.comments/p section.comments/div section#comments/article.comment/p div.comments/div.comment/p div#comments/ul/li/p ol.comments/li/p div.comment/p
div.comments/p article.comment/p div.discussion/p div.replies/p div.related/ul/li/a section.related/p div.recommended/a div.share/a ul.social/li/a div.breadcrumb/a
div.breadcrumbs/a td/a td/a div/a div.pagination/a div.tags/a div.hidden/p""".split()
OTHER_WORDS = """home about contact login register menu search cookies cookie privacy policy terms copyright rights reserved subscribe newsletter share
advertisement sponsored comment comments reply related read more sign up accept consent settings your experience site website email inbox free offer buy now
account password follow us help faq shop cart all categories tags previous next page""".split()
COMMON_WORDS = "the of and to in is that it was for on with as at by from this are be have we our you not or an they which".split()
MADE_WORDS = 50_000
DISCUSSION_WORDS = ("comments", "comment", "replies", "discussion")
# Elements that say what they hold, where a page doesn't use plain ones.
TELLING = frozenset("article main nav header footer aside section form".split())


def _names_of(part: str) -> tuple[str, ...]:
    """The path names of a part written as in the lists above."""
    names: list[str] = []
    for element in part.replace("/", " ").split():
        tag, *words = element.replace("#", ".").replace("-", ".").split(".")
        names += [tag, *["." + w for w in words]]
    return tuple(names)


KNOWN_NAMES = sorted({name for part in [*ARTICLE_HOLDERS, *OTHER_PARTS] for name in _names_of(part) if name[0] == "."})


@lru_cache(1)
def _vocabulary() -> list[str]:
    """Words of random letters, then the common and the other ones."""
    rng = np.random.default_rng(SEED)
    rows = rng.integers(97, 123, (MADE_WORDS, 12)).astype(np.uint8)
    return [row[:size].tobytes().decode() for row, size in zip(rows, rng.integers(2, 12, MADE_WORDS))] + COMMON_WORDS + OTHER_WORDS


def training_page(rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The blocks of a made page and their labels (1: main text). Words are random letters, mostly."""

    def pick(options: Sequence[T]) -> T:
        return options[rng.integers(len(options))]

    naming = pick(["known"] * 4 + ["none"] * 2 + ["unknown"] * 3 + ["misleading"] * 3)
    plain = naming != "known" and rng.random() < 0.6
    renamed: dict[str, str] = {}
    vocabulary = _vocabulary()

    def letters(n: int) -> list[str]:
        return [vocabulary[i] for i in rng.integers(0, MADE_WORDS, n).tolist()]

    def shown(path: tuple[str, ...]) -> tuple[str, ...]:
        """The path as this page names its elements."""
        if naming == "known":
            return path
        for name in path:
            if name[0] == "." and name not in renamed:
                renamed[name] = "" if naming == "none" else "." + letters(1)[0] if naming == "unknown" else pick(KNOWN_NAMES)
        return tuple(filter(None, (renamed[n] if n[0] == "." else "div" if plain and n in TELLING else n for n in path)))

    common = rng.random() * 0.5

    def text(least: int, most: int, of_other: float = 0.0) -> str:
        n = int(np.exp(rng.uniform(np.log(least), np.log(most + 1))))
        kinds, picks = rng.random(n), rng.integers(0, 1 << 30, n)
        at = np.where(kinds > 1 - common, MADE_WORDS + picks % len(COMMON_WORDS), picks % MADE_WORDS)
        at = np.where(kinds < of_other, MADE_WORDS + len(COMMON_WORDS) + picks % len(OTHER_WORDS), at)
        ends = np.where(rng.random(n) < 0.12, ". ", " ").tolist()
        return "".join(vocabulary[i] + end for i, end in zip(at.tolist(), ends)).strip(". ").capitalize() + "." * (n > 4)

    def discussion(outer: tuple[str, ...], part: tuple[str, ...]) -> list[Block]:
        """A heading, then comments with their writers and a link to answer."""
        inner = outer + part[:-1]
        found = [Block(f"{rng.integers(1, 90)} {pick(DISCUSSION_WORDS)}".title(), inner + ("h3",), 0.0)]
        for _ in range(rng.integers(1, 6)):
            found.append(Block(f"{letters(1)[0].title()} {rng.integers(1, 20)} {pick(['hours', 'days', 'minutes'])} ago", inner + ("div",), float(rng.random() < 0.3)))
            found.append(Block(text(2, 60), outer + part, 0.0))
            if rng.random() < 0.6:
                found.append(Block("Reply", inner + ("div",), 1.0))
        return found

    def other(outer: tuple[str, ...]) -> list[Block]:
        part = pick(OTHER_PARTS)
        names = tuple(n for n in _names_of(part) if n != "a")
        if any(word in part for word in DISCUSSION_WORDS) and (naming != "known" or rng.random() < 0.5):
            return discussion(outer, names)
        links = part.endswith("/a")
        told = pick([0.0, 0.1, 0.4]) if naming == "known" else 0.4
        return [Block(text(1, 5 if links else 60 if naming == "known" else 30, told), outer + names, float(links)) for _ in range(rng.integers(1, 9 if "li" in names or links else 4))]

    on_all = [pick(KNOWN_NAMES) for _ in range(pick([0, 0, 0, 1, 2, 4]))]  # names of the whole page tell nothing of a block
    outer = ("html", "body", *on_all, *pick([(), (), (), ("div",), ("div",), ("div", "div"), ("table", "tr", "td")]))
    blocks = [Block(text(2, 12), ("html", "head", "title"), 0.0)] if rng.random() < 0.9 else []
    labels = [0] * len(blocks)

    def add(new: list[Block], label: int) -> None:
        blocks.extend(b._replace(path=shown(b.path)) for b in new)
        labels.extend([label] * len(new))

    for _ in range(rng.integers(0, 5)):
        add(other(outer), 0)
    inner = outer + _names_of(pick(ARTICLE_HOLDERS)) + ("div",) * pick([0, 0, 1, 2])
    paragraphs = rng.integers(1 if naming == "known" else 3, pick([16] * 15 + [150]))
    longest = pick([5, 120, 120, 120]) if naming == "known" else 120
    if rng.random() < 0.7:
        add([Block(text(1, 12), inner + (pick(["h1", "h1", "h2"]),), 0.0)], 1)
    for at in range(paragraphs):
        part = _names_of(pick(ARTICLE_PARTS)) if naming == "known" or at % 2 else ("p",) if rng.random() < 0.8 else ("div",)
        heading = part[-1] in ("h1", "h2", "h3")
        least = 1 if naming == "known" or part[-1] != "p" else 6
        add([Block(text(least, min(12, longest) if heading else longest, pick([0, 0, 0, 0.04, 0.4] if naming == "known" else [0, 0, 0, 0.04])), inner + part, float(rng.random() < 0.2) * rng.random() * 0.6)], 1)
        if rng.random() < (0.12 if naming == "known" else 0.04):
            add(other(inner), 0)
    for _ in range(rng.integers(0, 5)):
        add(other(outer if rng.random() < 0.8 else inner), 0)
    return blocks, labels


@lru_cache(1)
def trained_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS) -> Labeller:
    """Trains the network on made pages, with Adam; the same weights every time."""
    rng = np.random.default_rng(SEED)
    made = [training_page(rng) for _ in range(pages)]
    data = sorted(((vectors(blocks), np.array(labels, np.float32)) for blocks, labels in made), key=lambda d: len(d[1]))
    batches = [data[at : at + BATCH] for at in range(0, len(data), BATCH)]
    shape = (INPUTS + HIDDEN + 1, 4 * HIDDEN)
    weights = [rng.normal(0, 0.1, shape).astype(np.float32) for _ in range(2)] + [rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)]
    for w in weights[:2]:
        w[-1, HIDDEN : 2 * HIDDEN] = 1  # remember at first
    mean, square, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(epochs):
        for at in rng.permutation(len(batches)):
            (x, lengths), (labels, _) = (padded([d[i] for d in batches[at]]) for i in (0, 1))
            step += 1
            rate = 0.01 * (1.02 - step / (epochs * len(batches)))
            for i, g in enumerate(Labeller(weights).gradients(x, lengths, labels)):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                change = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
                weights[i] = (weights[i] - rate * change).astype(np.float32)
    return Labeller(weights)


def main_text(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """The main text of each page: page_id, url, text.

    Takes page_id, url and html. The blocks labelled as main text are joined in
    page order by line breaks. A null or empty page, and one without main text,
    gives an empty text. One row comes back for each input row.
    """
    weights = pages.sparkSession.sparkContext.broadcast((labeller or trained_labeller()).weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(weights.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [blocks_of(page.as_py()) for page in part.column("html")]
                texts = ["\n".join(b.text for b, chance in zip(*of_page) if chance >= 0.5) for of_page in zip(found, labeller.label(found))]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def texts_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text(read_table(spark, root, "pages", "page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
