"""Words and hashes of whole text columns, computed on UTF-8 bytes with NumPy.

An Arrow string column is one run of bytes plus the offset of each text, so the
words of thousands of texts can be found and hashed in a few vector passes.
``text_blocks`` cuts a stream of Arrow batches into blocks of bounded size (a
single longer text is a block of its own); texts are never shortened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93 | 5)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its ``n + 1`` offsets; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold at most ``limit`` bytes, or a single text."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


#: one random-looking 64-bit value per byte value
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def byte_class(word_bytes: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(word_bytes)] = True
    return table


#: bytes of words that only white space ends
NOT_SPACE = ~byte_class(WHITE_SPACE)
#: bytes of ASCII digits and letters and of every character beyond ASCII
ALPHANUMERIC = byte_class(bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(128, 256)))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, _STEP_INVERSE)):
            values = np.full(n, base, np.uint64)
            values[0] = 1
            _powers[k] = np.multiply.accumulate(values)
    found = _powers[0][:n], _powers[1][:n]
    if n > 4 * BLOCK_BYTES:  # tables for a very long text are not kept
        _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    return found


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``n + 1`` running sums from which ``span_hashes`` gets the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``, the same wherever a span stands."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


@dataclass
class Words:
    """The words of a block: byte spans and hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # n + 1 entries: text i holds the words first[i] to first[i + 1]

    def texts(self) -> np.ndarray:
        """The number of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The longest runs of word bytes; no word reaches from one text into the next."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[0] = edge[-1] = True
    change = inside[1:] != inside[:-1]
    begins = inside.copy()
    begins[1:] &= change | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= change | edge[1:-1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(closes) + 1
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * _ODD + words[k : k + n]
    return mix(total)
