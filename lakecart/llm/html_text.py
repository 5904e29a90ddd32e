"""Main-text extraction with a recurrent block labeller.

A page is read as a sequence of leaf blocks. A bidirectional LSTM sees each
block's tag path, hashed words and shape, and labels it with the whole page as
context. The model is trained on pages composed from the layout parts below,
whose labels are therefore known, filled with text from a sample of real pages.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import table

#: Real pages whose text fills the training pages, and the number of those.
SAMPLE_PAGES, TRAINING_PAGES = 200, 1500
PATH, WORDS, HIDDEN = 256, 16, 24

# Elements without text of the page, void elements, and those that start a block.
_SKIPPED = "script|style|noscript|template|title|textarea|iframe"
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: A start tag ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table select body article section div".split())
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page in order: path of tags and names, text, characters inside links.

    Character references are decoded and white space is one space. Unclosed
    and stray tags are tolerated; a null page has no blocks.
    """
    found: list[tuple[tuple[str, ...], str, int]] = []
    opened: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, at, page = 0, 0, page or ""

    def flush() -> None:
        nonlocal parts, linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                found.append((tuple(n for _, names in opened for n in names), text, linked))
            parts, linked = [], 0

    def close(names: set[str], scopes: frozenset[str] = frozenset()) -> None:
        for i in range(len(opened) - 1, -1, -1):
            if opened[i][0] in names:
                del opened[i:]
                return
            if opened[i][0] in scopes:
                return

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            text = page[at : m.start()]
            parts.append(text)
            if any(tag == "a" for tag, _ in opened):
                linked += len(text)
        at = m.end()
        if not (tag := (m[3] or "").lower()):
            continue
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            close({tag})
        elif tag not in _VOID:
            if tag in _BLOCKS:
                close({"p"}, _SCOPES)
            if tag in _ENDS:
                close(_ENDS[tag], _SCOPES)
            names = re.findall(r"[a-z]+", " ".join(_NAMES.findall(m[4])).lower()) if m[4] else []
            opened.append((tag, (f"<{tag}", *names)))
    parts.append(page[at:])
    flush()
    return found


def _features(found: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """One row per block: hashed path, hashed words, and the block's shape and place."""
    rows = np.zeros((len(found), PATH + WORDS + 8), np.float32)
    for i, (path, text, linked) in enumerate(found):
        for name in path:
            rows[i, zlib.crc32(name.encode()) % PATH] = 1
        words = [zlib.crc32(word) % WORDS for word in text.lower().encode("utf-8", "replace").split(b" ")]
        rows[i, PATH : PATH + WORDS] = np.bincount(words, minlength=WORDS) / len(words)
        ends = sum(text.count(c) for c in ".!?") / len(text)
        rows[i, PATH + WORDS :] = (
            min(1, len(text) / 400), min(1, len(text) / 40), linked / max(len(text), linked), min(1, 20 * ends),
            text[-1] in ".!?", i / len(found), i == 0, i == len(found) - 1,
        )
    return rows


class Labeller:
    """A bidirectional LSTM that gives each block of a page its chance to be main text."""

    def __init__(self, seed: int = 0):
        random_, size = np.random.default_rng(seed), PATH + WORDS + 8
        make = lambda *shape: (random_.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {}
        for way in "fb":
            self.weights |= {f"x{way}": make(size, 4 * HIDDEN), f"h{way}": make(HIDDEN, 4 * HIDDEN), f"c{way}": np.zeros(4 * HIDDEN, np.float32)}
        self.weights |= {"o": make(2 * HIDDEN, 1), "co": np.zeros(1, np.float32)}

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages padded to one length, the order that reverses each, and where blocks are."""
        sizes = np.array([len(p) for p in pages])[:, None]
        x = np.zeros((len(pages), int(sizes.max()), pages[0].shape[1]), np.float32)
        for i, p in enumerate(pages):
            x[i, : len(p)] = p
        place = np.arange(x.shape[1])[None]
        return x, np.where(place < sizes, sizes - 1 - place, place)[:, :, None], place < sizes

    def _forward(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        w, n = self.weights, len(x)
        drive = x @ w[f"x{way}"] + w[f"c{way}"]
        h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
        outs, kept = np.empty((n, x.shape[1], HIDDEN), np.float32), []
        for t in range(x.shape[1]):
            z = drive[:, t] + h @ w[f"h{way}"]
            gates = 1 / (1 + np.exp(-np.clip(z[:, : 3 * HIDDEN], -30, 30)))
            keep, write, show = np.split(gates, 3, 1)
            new = np.tanh(z[:, 3 * HIDDEN :])
            before, c = c, keep * c + write * new
            kept.append((h, before, keep, write, show, new, np.tanh(c)))
            h = outs[:, t] = show * kept[-1][-1]
        return outs, kept

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The labels of several pages of similar length."""
        x, back, _ = self._batch(pages)
        ahead = self._forward(x, "f")[0]
        behind = np.take_along_axis(self._forward(np.take_along_axis(x, back, 1), "b")[0], back, 1)
        z = np.concatenate([ahead, behind], 2) @ self.weights["o"] + self.weights["co"]
        return [1 / (1 + np.exp(-np.clip(row[: len(p), 0], -30, 30))) for row, p in zip(z, pages)]

    def _learn(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradients of the cross entropy, back through time."""
        w = self.weights
        x, back, real = self._batch(pages)
        y = self._batch([a[:, None] for a in labels])[0]
        turned = np.take_along_axis(x, back, 1)
        (ahead, kept_f), (behind, kept_b) = self._forward(x, "f"), self._forward(turned, "b")
        both = np.concatenate([ahead, np.take_along_axis(behind, back, 1)], 2)
        off = (1 / (1 + np.exp(-np.clip(both @ w["o"] + w["co"], -30, 30))) - y) * real[:, :, None] / real.sum()
        slopes = {"o": np.einsum("nti,ntj->ij", both, off), "co": off.sum((0, 1))}
        down = off @ w["o"].T
        for way, source, kept, d in (("f", x, kept_f, down[:, :, :HIDDEN]), ("b", turned, kept_b, np.take_along_axis(down[:, :, HIDDEN:], back, 1))):
            dz, dh, dc = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), 0, 0
            slopes[f"h{way}"] = np.zeros_like(w[f"h{way}"])
            for t in range(x.shape[1] - 1, -1, -1):
                h, before, keep, write, show, new, bent = kept[t]
                dh = dh + d[:, t]
                dc = dc + dh * show * (1 - bent**2)
                dz[:, t] = np.concatenate(
                    [dc * before * keep * (1 - keep), dc * new * write * (1 - write), dh * bent * show * (1 - show), dc * write * (1 - new**2)], 1
                )
                slopes[f"h{way}"] += h.T @ dz[:, t]
                dh, dc = dz[:, t] @ w[f"h{way}"].T, dc * keep
            slopes |= {f"x{way}": np.einsum("nti,ntj->ij", source, dz, optimize=True), f"c{way}": dz.sum((0, 1))}
        return slopes

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6, rate: float = 0.01, seed: int = 0) -> Labeller:
        """Adam over batches of pages of similar length."""
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        batches = [order[i : i + 32] for i in range(0, len(order), 32)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square, step, shuffle = {k: np.zeros_like(v) for k, v in mean.items()}, 0, random.Random(seed)
        for epoch in range(epochs):
            shuffle.shuffle(batches)
            for batch in batches:
                step += 1
                for k, slope in self._learn([pages[i] for i in batch], [labels[i] for i in batch]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.99 * square[k] + 0.01 * slope**2
                    self.weights[k] -= rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self


# Layout parts of the training pages: where main text stands, and what stands around it.
MAIN = ["article", "main", "div class=content", "div id=content", "div class=post", "div class=entry-content", "div class=article-body", "section class=story", "div id=main role=main", "div class=text", "div"]
LISTS = ["nav", "div class=menu", "ul class=nav", "div id=navigation", "div class=breadcrumbs", "div class=related", "aside class=sidebar", "div class=tags", "div class=share", "header", "div class=toc"]
PROSE = [
    "div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=banner", "div class=promo", "div class=sponsored", "aside", "aside class=widget", "div class=sidebar", "div id=sidebar",
    "div class=cookie-notice", "div class=cookies", "div class=notice", "div id=consent", "div class=alert", "div class=popup", "div class=newsletter", "div class=subscribe", "header", "div class=header", "div id=header",
]
FORMS = ["form", "form class=search", "form id=login", "div class=signup", "form class=newsletter"]
COMMENTS = ["div class=comments", "section id=comments", "div class=comment-list", "ol class=comments", "div id=disqus", "section class=reader-comments", "div class=responses"]
FOOTERS = ["footer", "div class=footer", "div id=footer", "div class=copyright", "footer class=legal"]
_MARK = "\ue000"


def training_page(texts: list[str], seed: int) -> str:
    """A page composed at random; main blocks begin with a private-use character."""
    r = random.Random(seed)

    def words(least: int, most: int) -> str:
        found, n = [], r.randint(least, most)
        while len(found) < n:
            found += r.choice(texts).split()
        at = r.randrange(len(found) - n + 1)
        return html.escape(" ".join(found[at : at + n])) + r.choice([".", ".", ""])

    def inside(part: str, body: str) -> str:
        return f"<{part}>{body}</{part.split()[0]}>"

    def around(kind: list[str]) -> str:
        part = r.choice(kind)
        if kind is LISTS:
            items = [inside("a href=x", words(1, 4)) for _ in range(r.randint(2, 8))]
            return inside(part, inside("ul", "".join(inside("li", i) for i in items)) if r.random() < 0.7 else " ".join(items))
        if kind is FORMS:
            return inside(part, inside("label", words(1, 4)) + "<input name=q>" + inside("button", words(1, 2)))
        if kind is COMMENTS:
            one = r.choice(["div class=comment", "li", "p", "article class=comment"])
            return inside(part, (inside("h3", words(1, 3)) if r.random() < 0.6 else "") + "".join(inside(one, r.choice(["", inside("b", words(1, 2))]) + words(3, 60)) for _ in range(r.randint(1, 6))))
        body = words(2, 40)
        return inside(part, inside("p", body) if r.random() < 0.4 else body)

    def main() -> str:
        found = [inside(r.choice(["h1", "h1", "h2"]), _MARK + words(2, 14))] if r.random() < 0.85 else []
        for _ in range(r.choice([1, 2, 3, 5, 8, 15, 30])):
            kind = r.random()
            if kind < 0.08:
                found.append(inside("h2", _MARK + words(1, 8)))
            elif kind < 0.14:
                found.append(inside("ul", "".join(inside("li", _MARK + words(1, 20)) for _ in range(r.randint(1, 5)))))
            elif kind < 0.2:
                found.append(inside(r.choice(["blockquote", "pre", "td", "figcaption"]), _MARK + words(2, 30)))
            elif kind < 0.35:
                found.append("<p><b>" + _MARK + words(1, 80) + "<br>")
            else:
                found.append(inside("p", _MARK + words(1, r.choice([3, 20, 80, 200])) + (inside("a href=x", words(1, 3)) if r.random() < 0.2 else "")))
            if r.random() < 0.04:
                found.append(around(r.choice([PROSE, LISTS])))
        return "".join(found)

    before = [around(r.choice([LISTS, LISTS, PROSE, PROSE, FORMS])) for _ in range(r.randint(0, 4))]
    after = [around(r.choice([LISTS, PROSE, FORMS, COMMENTS, COMMENTS])) for _ in range(r.randint(0, 3))]
    body, late = main(), around(COMMENTS) if r.random() < 0.15 else ""
    after += [around(FOOTERS)] if r.random() < 0.8 else []
    page = "".join(before) + inside(r.choice(MAIN), body + late) + "".join(after)
    return f"<html><body>{inside('div class=' + r.choice(['page', 'wrapper', 'container']), page) if r.random() < 0.4 else page}</body></html>"


def fit_labeller(texts: list[str], pages: int = TRAINING_PAGES) -> Labeller:
    """Train on composed pages filled with words of ``texts``."""
    texts = [t for t in texts if t.split()] or ["some text to fill a page with"]
    features, labels = [], []
    for seed in range(pages):
        found = blocks(training_page(texts, seed))
        labels.append(np.array([text.startswith(_MARK) for _, text, _ in found], np.float32))
        features.append(_features([(path, text.replace(_MARK, "") or ".", linked) for path, text, linked in found]))
    return Labeller().fit(features, labels)


def main_texts(labeller: Labeller, pages: list[str | None]) -> list[str]:
    """The main text of each page: its main blocks, one a line."""
    found = [blocks(p) for p in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, b in enumerate(found) if b), key=lambda i: len(found[i]))
    while order:
        # Pages of similar length together, up to some thousand blocks at once.
        n = max(1, min(len(order), 4096 // len(found[order[min(len(order), 64) - 1]])))
        batch, order = order[:n], order[n:]
        for i, chances in zip(batch, labeller.chances([_features(found[i]) for i in batch])):
            texts[i] = "\n".join(text for (_, text, _), chance in zip(found[i], chances) if chance > 0.5)
    return texts


def with_main_text(pages: DataFrame, page: str = "html", text: str = "text", key: str = "page_id") -> DataFrame:
    """Add the main text of each page; it is empty for a null, empty or textless page.

    About ``SAMPLE_PAGES`` pages, chosen by a hash of their ``key``, lend their
    words to the training pages. All rows and other columns stay.
    """
    share = min(1.0, SAMPLE_PAGES / max(1, pages.count()))
    sample = pages.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20)).select(page)
    words = [text for row in sample.toLocalIterator() for _, text, _ in blocks(row[0])]
    shared = pages.sparkSession.sparkContext.broadcast(fit_labeller(words))

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            values = [p if isinstance(p, str) else None for p in batch]
            yield pd.Series([t for i in range(0, len(values), 256) for t in main_texts(shared.value, values[i : i + 256])], dtype=object)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pages.withColumn(text, F.pandas_udf(extract, "string").asNondeterministic()(F.col(page)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = with_main_text(table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
    return pages.withColumn("n_chars", F.length("text").cast("long"))
