"""Quality rules on the words, lines and repeated passages of a text.

Repetition is found with a suffix array over the words of each text, built by
prefix doubling. The longest common prefix of neighbouring suffixes gives, for
every word, the longest passage starting there that occurs elsewhere in the text.
The union of those passages is the repeated part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.columns import with_text_results
from linetally.llm.textbytes import (
    NOT_SPACE,
    Words,
    byte_class,
    find_words,
    mix,
    prefix_hashes,
    span_hashes,
    text_bytes,
    window_hashes,
)

MIN_WORDS = 50
MAX_REPEATED_WINDOW_PERCENT = 50
WINDOW = 3
#: passages of fewer words are idioms, not repetition
MIN_PASSAGE_WORDS = 10
#: both copies count, so a tenth of the text adds nothing; web corpora are commonly cut there
MAX_COVERED_PERCENT = 20
#: a long paragraph; refrains, quotations and set phrases are shorter
MAX_PASSAGE_WORDS = 100
#: markup and table signs; running text has hardly any
MAX_SYMBOLS_PERCENT = 20

SYMBOLS = byte_class(b"#*$%&|<>")

RESULTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_covered_words long, longest_repeat long"
)


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set between each two entries of ``first``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the runs."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _classes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each key among the distinct keys, and whether it occurs twice."""
    _, rank, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return rank, counts[rank] > 1


def repeat_lengths(words: Words) -> np.ndarray:
    """For each word the length of the longest passage from it that its text repeats.

    Passages under three words count as none. Only suffixes that start with a
    repeated window of three words enter the suffix array; all others are unique.
    """
    n = len(words.hashes)
    lengths = np.zeros(n, np.int64)
    if n < WINDOW:
        return lengths
    text = words.texts()
    salt = mix(text.astype(np.uint64) + np.uint64(1))
    windows = window_hashes(words.hashes, WINDOW) ^ salt[: n - WINDOW + 1]
    whole = text[: n - WINDOW + 1] == text[WINDOW - 1 :]
    places = np.flatnonzero(whole)
    rank, twice = _classes(windows[places])
    places, rank = places[twice], rank[twice]
    if not len(places):
        return lengths
    alone = -1 - np.arange(n + 1)  # unequal to every other rank
    levels, size = [], WINDOW
    while True:
        level = alone.copy()
        level[places] = rank
        levels.append(level)
        if not _classes(rank)[1].any():
            break
        beyond = level[np.minimum(places + size, n)]
        # rank pairs; unique suffixes and ends of texts order by their place
        rank = np.unique((rank.astype(np.int64) << 32) + (beyond + n + 2), return_inverse=True)[1]
        size *= 2
    order = places[np.argsort(rank)]
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][np.minimum(a + common, n)] == levels[k][np.minimum(b + common, n)]
        common[same] += WINDOW << k
    ends = words.first[1:][text]
    for _ in range(WINDOW - 1):
        x, y = a + common, b + common
        inside = (x < ends[a]) & (y < ends[b]) & (text[a] == text[b]) & (common > 0)
        inside[inside] = words.hashes[x[inside]] == words.hashes[y[inside]]
        common[inside] += 1
    np.maximum.at(lengths, a, common)
    np.maximum.at(lengths, b, common)
    return lengths


def measure(block: pa.RecordBatch) -> dict[str, pa.Array]:
    """The columns of ``RESULTS`` for a block of texts."""
    data, offsets = text_bytes(block["text"])
    words = find_words(data, offsets, NOT_SPACE)
    n = len(words.starts)
    text = words.texts()

    # lines that hold a word and equal an earlier line of the text
    cuts = np.flatnonzero(data == 0x0A)
    begins = np.union1d(cuts + 1, offsets[:-1][np.diff(offsets) > 0])
    begins = begins[begins < len(data)]
    stops = np.append(begins, len(data))[1:]
    stops = stops - (data[stops - 1] == 0x0A)
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, begins)
    begins, stops = begins[filled], stops[filled]
    owner = np.searchsorted(offsets, begins, "right") - 1
    lines = span_hashes(prefix_hashes(data), begins, stops) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    distinct = np.zeros(len(lines), bool)
    distinct[np.unique(lines, return_index=True)[1]] = True
    dup_lines = np.bincount(owner[~distinct], minlength=block.num_rows)

    lengths = repeat_lengths(words)
    windows = np.flatnonzero(lengths >= WINDOW)
    repeated = _covered(windows, np.full(len(windows), WINDOW), n)
    passages = np.flatnonzero(lengths >= MIN_PASSAGE_WORDS)
    covered = _covered(passages, lengths[passages], n)
    longest = np.zeros(block.num_rows, np.int64)
    np.maximum.at(longest, text, lengths)

    code_points = (data & 0xC0) != 0x80
    return {
        "n_words": pa.array(np.diff(words.first)),
        "word_chars": pa.array(_per_text(code_points & NOT_SPACE[data], offsets)),
        "n_symbols": pa.array(_per_text(SYMBOLS[data], offsets)),
        "n_dup_lines": pa.array(dup_lines.astype(np.int64)),
        "n_repeat_words": pa.array(_per_text(repeated, words.first)),
        "n_covered_words": pa.array(_per_text(covered, words.first)),
        "longest_repeat": pa.array(longest),
    }


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each whole text, ``base_failed``, ``marked_up`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of the words in repeated
    windows of three. Beyond that a text is rejected when repeated passages of ten
    or more words cover over 20 % of its words, or when one is longer than 100
    words. ``marked_up`` says that there are over 20 signs of ``#*$%&|<>`` for 100 words;
    it doesn't decide what is kept. A null text has no words and fails. Columns of ``docs``
    that are named like a result are replaced; all rows stay.
    """
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_WINDOW_PERCENT * F.col("n_words")
    )
    repetitive = (100 * F.col("n_covered_words") > MAX_COVERED_PERCENT * F.col("n_words")) | (
        F.col("longest_repeat") > MAX_PASSAGE_WORDS
    )
    return (
        with_text_results(docs, RESULTS, measure)
        .withColumn("base_failed", base)
        .withColumn("marked_up", 100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words"))
        .withColumn("kept", ~(base | repetitive))
    )
