"""Packing of tokenised documents into training sequences of fixed size.

Only documents longer than a sequence are cut. Pieces are dealt into groups of
bounded size; each group is packed by best fit, largest first, and then improved by
local search: bins that aren't full exchange items with the emptiest bins (a move,
one for one, or one for two), each time making a fuller bin fuller, until some of
the emptiest bins are no longer needed.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm.textbytes import text_blocks

CAPACITY = 2048
#: pieces packed together; each group wastes at most part of a sequence
GROUP_PIECES = 50_000
SEARCH_PASSES = 12
END_OF_TEXT = 0
#: distinct words whose tokens a task remembers
REMEMBERED_WORDS = 400_000

_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to tokenizers


#: the text steps of tokenizers whose words can be given straight to their BPE model
_LOWER_CASE_WORDS = (
    ["NFC", "Replace", "Lowercase"],
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
#: how byte-level models write the bytes of a word
_BYTE_LETTERS = {
    byte: 256 + k
    for k, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b))
}


class WordEncoder(dict):
    """Token ids of whole texts, for tokenizers that never join words across white space.

    Each distinct word is encoded once and remembered (as this dictionary's items),
    which gives the same ids as encoding the text at a fraction of the time. Sent to
    the tasks as a broadcast, it stays in a worker process from task to task.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition = definition
        self.tokenizer = None

    def __reduce__(self):
        return WordEncoder, (self.definition,)

    def _load(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        steps = json.loads(self.definition)
        normalizers = [x["type"] for x in (steps["normalizer"] or {}).get("normalizers", [])]
        splits = (steps["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.plain = (normalizers, splits[0].get("pattern", {}).get("Regex")) == _LOWER_CASE_WORDS

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word[:-1] if word[-1] in ".," else word
        if self.plain and core.isalpha() and "\u03a3" not in core and is_normalized("NFC", word):
            if core is not word:
                ids = self[core] + self[word[-1]]
            elif core.islower() or core.lower() == core:
                letters = core if core.isascii() else core.encode().decode("latin-1").translate(_BYTE_LETTERS)
                ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            else:
                ids = self[core.lower()]
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.tokenizer is None:
            self._load()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        rare = [*self.special, *_SEPARATORS]
        return [
            self._whole(text) if any(x in text for x in rare) else b"".join([self[word] for word in text.split()])
            for text in texts
        ]


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, tokens: bool = True) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, tokens)`` for the token ids of each text.

    A document's ids end with id 0; a null or empty text is that id alone. ``tokens``
    holds little-endian unsigned 32-bit ids and can be left out. Documents without an
    id or that share one are packed like any other; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = spark.sparkContext.broadcast(WordEncoder(file.read()))
    size = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            owners, pieces, lengths, sums, values = [], [], [], [], []
            texts = [text or "" for text in block["text"].to_pylist()]
            for i, ids in enumerate(encoder.value.encode(texts)):
                ids += END_OF_TEXT.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    owners.append(i)
                    pieces.append(k)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    values.append(part if tokens else b"")
            columns = {
                "doc_id": block["doc_id"].take(pa.array(owners, pa.int32())),
                "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(np.array(pieces, np.int64) * capacity),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if tokens:
                columns["tokens"] = pa.array(values, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", tokens binary" * tokens
    return docs.select("doc_id", "text").mapInArrow(run, schema)


class Packer:
    """Bins of items of whole lengths, each of at most ``capacity`` in all."""

    def __init__(self, lengths: np.ndarray, capacity: int = CAPACITY):
        self.length, self.capacity = lengths.tolist(), capacity
        self.bins = self._best_fit(np.argsort(-lengths, kind="stable").tolist())
        for _ in range(SEARCH_PASSES):
            better = self._exchange()
            if better is None:
                break
            self.bins = better

    def _best_fit(self, items: list[int]) -> list[list[int]]:
        """Each item, largest first, goes to the fullest bin with room for it."""
        bins: list[list[int]] = []
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0  # bit r is set when a bin has room r
        for item in items:
            size = self.length[item]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                target = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
                bins[target].append(item)
            else:
                room, target = self.capacity, len(bins)
                bins.append([item])
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
        return bins

    def _exchange(self) -> list[list[int]] | None:
        """Fill bins from the emptiest ones and pack what is left of those again.

        Returns the new bins if they are fewer, else None.
        """
        length = self.length
        fill = [sum(length[i] for i in items) for items in self.bins]
        order = sorted(range(len(fill)), key=fill.__getitem__)
        partly = [b for b in order if fill[b] < self.capacity]
        emptiest = partly[: max(2, len(partly) // 4)]
        if len(partly) < 3:
            return None
        spare: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        sizes = 0  # bit s is set when a spare item has size s

        def put(item: int) -> None:
            nonlocal sizes
            spare[length[item]].append(item)
            sizes |= 1 << length[item]

        for b in emptiest:
            for item in self.bins[b]:
                put(item)
        result = [list(self.bins[b]) for b in order if fill[b] == self.capacity]
        for b in reversed(partly[len(emptiest) :]):
            items, room = list(self.bins[b]), self.capacity - fill[b]
            while room:
                # give nothing, one item or two for the spare item that fills most
                best, gain = None, 0
                given = [()] + [(i,) for i in items]
                given += [(i, j) for k, i in enumerate(items) for j in items[:k]] if len(items) < 12 else []
                for out in given:
                    least = sum(length[i] for i in out)
                    fitting = (sizes & ((1 << (least + room + 1)) - 1)) >> (least + gain + 1)
                    if fitting:
                        gain += fitting.bit_length()
                        best = out, least + gain
                        if gain == room:
                            break
                if best is None:
                    break
                out, size = best
                items.append(spare[size].pop())
                if not spare[size]:
                    sizes &= ~(1 << size)
                for item in out:
                    items.remove(item)
                    put(item)
                room -= gain
            result.append(items)
        left = [item for size in range(self.capacity, -1, -1) for item in spare[size]]
        result += self._best_fit(left)
        return result if len(result) < len(self.bins) else None


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = np.asarray(table["length"])
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        base = table["group"][0].as_py() << 32
        for number, items in enumerate(Packer(lengths, capacity).bins):
            sequence[items] = base + number
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        return table.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset)
        )

    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces(doc_id, piece, length, ...)`` with a ``sequence_id`` and an ``offset`` in it.

    Pieces of a sequence follow each other without gaps. ``pieces`` should be a
    stored table with short rows, since it is counted first. No piece may be longer than ``capacity``.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    # all columns, so that pieces whose documents share an id or have none spread too
    number = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return (
        pieces.withColumn("group", number)
        .groupBy("group")
        .applyInArrow(_pack(capacity), f"{fields}, sequence_id long, offset long")
    )
