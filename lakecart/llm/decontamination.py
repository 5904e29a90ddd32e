"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the test items. A document is read
once, word by word, while the automaton tracks the longest run that ends there
and also occurs in an item. Runs of ``window`` words, and short items found
whole, are contamination.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import beside, table, text_udf, written

WINDOW = 10

#: Words are runs of ASCII letters and digits and all non-ASCII characters.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FOUND = "n_words bigint, item_ids array<string>, spans array<struct<first:int,after:int,start:int,stop:int>>"


def words(text: str | None) -> list[bytes]:
    """The words of a text with A to Z lower-cased; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class ItemAutomaton:
    """The suffix automaton of ``items``, pairs of an id and a text."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.items, self.window = items, window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, w) for item, text in items if (w := words(text))]
        for _, item_words in texts:
            last = 0
            for word in item_words:
                last = self._add(last, word)
        #: By state: items with the window that ends there; by state: short items found whole.
        self.windows: dict[int, set] = {}
        self.whole: dict[int, list[tuple[int, str | None]]] = {}
        for item, item_words in texts:
            state = 0
            for n, word in enumerate(item_words, 1):
                state = self.next[state][word]
                if n >= window:
                    self.windows.setdefault(self._window_state(state), set()).add(item)
            if len(item_words) < window:
                self.whole.setdefault(state, []).append((len(item_words), item))
        # A short item also ends wherever a longer run ends with it.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if above := self.whole.get(self.link[state]):
                self.whole[state] = self.whole.get(state, []) + above

    def __reduce__(self):
        return type(self), (self.items, self.window)

    def _new(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for ``state`` followed by ``word``, cut off from longer runs in ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, text: str | None) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        """Word count, ids of the items found, and the spans as word and character ranges."""
        follow, link, length, whole, window = self.next, self.link, self.length, self.whole, self.window
        state = run = 0
        found: set = set()
        spans: list[list[int]] = []
        text_words = words(text)
        for i, word in enumerate(text_words, 1):
            target = follow[state].get(word)
            while target is None and state:
                state = link[state]
                run = length[state]
                target = follow[state].get(word)
            if target is None:
                continue
            state, run = target, run + 1
            if run >= window or state in whole:
                sizes = []
                if run >= window:
                    sizes.append(window)
                    found |= self.windows[self._window_state(state)]
                for size, item in whole.get(state, ()):
                    if size <= run:
                        sizes.append(size)
                        found.add(item)
                if sizes:
                    first = i - max(sizes)
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append([first, i])
        if not spans:
            return len(text_words), [], []
        at = [m.span() for m in WORD.finditer(text)]
        return len(text_words), sorted(i for i in found if i is not None), [(a, b, at[a][0], at[b - 1][1]) for a, b in spans]


def _joined(spans: Column) -> Column:
    """Sort the spans and join those that touch or overlap."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(
            last["first"].alias("first"),
            F.greatest(last["after"], span["after"]).alias("after"),
            last["start"].alias("start"),
            F.greatest(last["stop"], span["stop"]).alias("stop"),
        )
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["after"] >= span["first"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    none = F.array().cast("array<struct<first:int,after:int,start:int,stop:int>>")
    return F.when(F.size(spans) < 2, spans).otherwise(F.aggregate(F.array_sort(spans), none, add))


def with_passages(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, block_bytes: int = 2_000_000) -> DataFrame:
    """Add ``found``: word count, item ids and spans of benchmark passages.

    ``items`` has ``item_id`` and ``text``. The automaton is broadcast, so no
    more than about ``block_bytes`` of item text go into one, which takes some
    100 times as much memory in each Python worker; more items are
    matched block after block, with the documents written in between. Null and
    empty texts have no words and no spans. Items without words are never
    found, repeated items count once by id, and one without an id marks its
    spans but isn't listed. Rows and other columns stay as they are.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    for i in range(max(1, blocks)):
        rows = [tuple(r) for r in items.where(block == i).collect()]
        shared = spark.sparkContext.broadcast(ItemAutomaton(rows, window))
        find = text_udf(FOUND, lambda shared=shared: shared.value.find)
        if i == 0:
            docs = docs.withColumn("found", find(F.col(text)))
            continue
        both = F.struct(
            F.col("found.n_words").alias("n_words"),
            F.array_sort(F.array_union("found.item_ids", "_found.item_ids")).alias("item_ids"),
            _joined(F.concat("found.spans", "_found.spans")).alias("spans"),
        )
        docs = written(docs, "passages").withColumn("_found", find(F.col(text))).withColumn("found", both).drop("_found")
    return docs


def n_hit(found: Column) -> Column:
    """Words inside the spans."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])


def remove_passages(docs: DataFrame, items: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of ``text``; drop documents that consist of them.

    A document with more than ``max_coverage`` of its words inside passages is
    dropped. A line feed takes the place of each removed span, and ``n_chars``,
    where there is one, follows the text. All other documents stay untouched.
    """
    marked = with_passages(beside(docs, "text"), items)
    spans, text = F.col("found.spans"), F.col("text")
    before = F.transform(spans, lambda s, i: F.substring(text, F.when(i == 0, 1).otherwise(F.get(spans, i - 1)["stop"] + 1), s["start"] - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"])))
    rest = F.substring(text, F.element_at(spans, -1)["stop"] + 1, F.length(text))
    clean = F.when(F.size(spans) > 0, F.array_join(F.concat(before, F.array(rest)), "\n")).otherwise(text)
    kept = marked.where(n_hit(F.col("found")) <= max_coverage * F.col("found.n_words")).withColumn("clean", clean)
    length = F.when(F.size(spans) > 0, F.length("clean").cast("long")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None
    new = {"text": F.col("clean"), "n_chars": length}
    return kept.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages of benchmark items in every document."""
    docs = with_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    found = F.col("found")
    return docs.select(
        "doc_id",
        "found.n_words",
        n_hit(found).alias("n_hit"),
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )
