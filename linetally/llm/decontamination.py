"""Removal of benchmark passages, found with a suffix automaton of the test items.

The automaton holds every run of consecutive words of every item. Documents are
streamed through it word by word; its state gives the longest run of item words
that ends at the present word. A run as long as the window is a hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.columns import with_results_of_passes
from linetally.llm.textbytes import ALPHANUMERIC, LOWER, find_words, text_bytes, window_hashes

WINDOW = 10
#: words of benchmark items in one automaton (about 1 kB each in a task's memory)
AUTOMATON_WORDS = 200_000
#: a document with a larger share of benchmark words is removed whole
MAX_HIT_PERCENT = 80


class ItemAutomaton:
    """Generalised suffix automaton over the words (as hashes) of several items."""

    def __init__(self, items: list[tuple[int, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: states where a whole window ends: its size and the items that hold it
        self.ends: dict[int, tuple[int, set[int]]] = {}
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._add(last, word)
        for item, words in items:
            size = min(window, len(words))
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    length = min(length, self.length[state])
                    self.ends.setdefault(state, (size, set()))[1].add(item)
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)
        grams = [window_hashes(np.array(words, np.uint64), self.shortest) for _, words in items]
        self.grams = np.unique(np.concatenate(grams)) if grams else np.zeros(0, np.uint64)
        #: the nearest state at or above each one where a window ends
        self.above = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.above[state] = state if state in self.ends else self.above[self.link[state]]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.link) - 1

    def _add(self, last: int, word: int) -> int:
        """The state of the text so far with one more word."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            new, at = len(self.link) - 1, last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at < 0:
                return new
        else:
            new, at = -1, last
        below = self.next[at][word]
        if self.length[below] != self.length[at] + 1:
            split = self._copy(below, self.length[at] + 1)
            self.link[below] = split
            while at >= 0 and self.next[at].get(word) == below:
                self.next[at][word] = split
                at = self.link[at]
            below = split
        if new < 0:
            return below
        self.link[new] = below
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """Read a word: the state and length of the longest item run that now ends here."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which words of a text lie in a window, and the items whose windows occur."""
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        size = self.shortest
        grams = window_hashes(words, size)
        if not len(self.grams) or not len(grams):
            return hit[:-1] > 0, items
        at = np.searchsorted(self.grams, grams)
        seen = np.flatnonzero(self.grams[np.minimum(at, len(self.grams) - 1)] == grams)
        # only stretches made of known short runs can hold a window
        for stretch in np.split(seen, np.flatnonzero(np.diff(seen) > 1) + 1) if len(seen) else ():
            state = length = 0
            for i in range(int(stretch[0]), int(stretch[-1]) + size):
                state, length = self.step(state, length, int(words[i]))
                end = self.above[state] if state else -1
                while end > 0:
                    width, holders = self.ends[end]
                    if width <= length:
                        hit[i + 1 - width] += 1
                        hit[i + 1] -= 1
                        items |= holders
                    end = self.above[self.link[end]]
        return np.cumsum(hit[:-1]) > 0, items


def item_words(texts: pa.Array) -> list[list[int]]:
    """The normalised words of each text, as hashes."""
    data, offsets = text_bytes(texts)
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    return [words.hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def automata(benchmark: DataFrame, window: int = WINDOW) -> Iterator[tuple[ItemAutomaton, bool]]:
    """Automata that hold all items of ``benchmark(item_id, text)`` between them, and whether it is the last."""
    items, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL AND item_id IS NOT NULL").toLocalIterator():
        words = item_words(pa.array([row["text"]]))[0]
        if items and size + len(words) > AUTOMATON_WORDS:
            yield ItemAutomaton(items, window), False
            items, size = [], 0
        items.append((row["item_id"], words))
        size += len(words)
    yield ItemAutomaton(items, window), True


RESULTS = "n_words long, hit_words array<int>, item_ids array<long>"


def _search(automaton, first: bool):
    """Add the hits of one automaton to those of earlier passes."""

    def compute(block: pa.RecordBatch) -> dict[str, pa.Array]:
        data, offsets = text_bytes(block["text"])
        words = find_words(LOWER[data], offsets, ALPHANUMERIC)
        hits, items = [], []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            hit, holders = automaton.value.hits(words.hashes[a:b])
            hits.append(np.flatnonzero(hit).astype(np.int32))
            items.append(sorted(holders))
        if not first:
            hits = [np.union1d(x, y) for x, y in zip(hits, block["hit_words"].to_pylist(), strict=True)]
            items = [sorted({*x, *y}) for x, y in zip(items, block["item_ids"].to_pylist(), strict=True)]
        return {
            "n_words": pa.array(np.diff(words.first)),
            "hit_words": pa.array(hits, pa.list_(pa.int32())),
            "item_ids": pa.array(items, pa.list_(pa.int64())),
        }

    return compute


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, the numbers of the ``hit_words`` and the ``item_ids``.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower
    case. A word is hit inside any occurrence of ``window`` consecutive words of an
    item, or of a whole item that is shorter. Null texts have no words, items
    without words or id match nothing, and repeated items count once by their id. Columns
    named like a result are replaced. A large benchmark is taken in parts of
    bounded size, with one pass over the documents for each; the hits so far are stored
    before the next one, so a task holds one automaton.
    """
    share = docs.sparkSession.sparkContext.broadcast
    passes = (_search(share(automaton), k == 0) for k, (automaton, _) in enumerate(automata(benchmark, window)))
    return with_results_of_passes(docs, RESULTS, passes)


def _without_hits(column: pa.Array, hits: pa.Array) -> pa.Array:
    """Each text without its hit words and all that stands between those."""
    texts = column.to_pylist()
    for i, hit in enumerate(hits.to_pylist()):
        if not hit:
            continue
        data, offsets = text_bytes(column.slice(i, 1))
        words = find_words(LOWER[data], offsets, ALPHANUMERIC)
        text, places, kept, at = data.tobytes(), np.array(hit), [], 0
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
            kept.append(text[at : int(words.starts[run[0]])])
            at = int(words.ends[run[-1]])
        texts[i] = b"".join([*kept, text[at:]]).decode()
    return pa.array(texts, pa.string())


def _search_and_cut(automaton, first: bool, last: bool):
    """Like ``_search``; the last pass also cuts the hits of all passes from the texts."""
    search = _search(automaton, first)

    def compute(block: pa.RecordBatch) -> dict[str, pa.Array]:
        found = search(block)
        return found | {"text": _without_hits(block["text"], found["hit_words"]) if last else block["text"]}

    return compute


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without benchmark passages, and without the documents made of little else.

    The columns are those of ``docs``. Documents with over 80 % of their words in
    benchmark windows are removed; from others only the passages are cut. The windows
    of all parts of a large benchmark are found in the original text before any is cut.
    Texts are searched and cut in the same Python process, so a task needs only one.
    """
    share = docs.sparkSession.sparkContext.broadcast
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("others")
    passes = (
        _search_and_cut(share(automaton), k == 0, last) for k, (automaton, last) in enumerate(automata(benchmark))
    )
    found = with_results_of_passes(docs.select("text", others), f"{RESULTS}, text string", passes)
    mostly = 100 * F.size("hit_words") > MAX_HIT_PERCENT * F.col("n_words")
    return found.where(~mostly).select(
        *("text" if name == "text" else F.col("others")[name].alias(name) for name in docs.columns)
    )
