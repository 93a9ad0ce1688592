"""Removal of passages that an earlier document already has, with sparse suffix arrays.

A passage is ``PASSAGE`` bytes. Sorting every suffix of every text would move each
byte fifty times, so suffixes are taken at anchors only: in every passage, the run
of ``LEAD`` bytes with the smallest hash. Equal passages have equal anchors.

1. Anchors meet by the hash of their lead. Where the whole surroundings of an anchor
   (all passages it can stand for) equal those in an earlier document, they go. Anchors
   whose lead occurs nowhere else are done.
2. For the rest, where surroundings differ, the suffixes are dealt into ranges by
   their leading bytes (Spark samples the splitters) and sorted by multikey
   quicksort. Common prefixes of neighbours, to the right and to the left of the
   anchor, tell which passages are equal. A lead is never split between ranges, so no
   comparison crosses a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.textbytes import mix, powers, prefix_hashes, span_hashes, text_blocks, text_bytes

PASSAGE = 50
LEAD = 24
REACH = PASSAGE - LEAD  # how far before its anchor a passage can start
#: anchors that meet in one group of the first step, on average
ANCHORS_PER_BUCKET = 1_000_000
#: anchors a task collects before it hands them on, and suffixes sorted at a time
HELD = 1_000_000
SORTED = 100_000
TEXT_PER_ANCHOR = 13
#: bits of a place in a text, and how many tags tell apart the texts of rows that share an id
PLACE_BITS, TAGS = 31, 1 << 30


def _slide(function, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = function(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return function(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray):
    """Places of all anchors, their texts, and hashes of their leads and surroundings."""
    n = len(data)
    if n < PASSAGE:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = prefix_hashes(data)
    leads = mix((sums[LEAD:] - sums[:-LEAD]) * powers(n + 1)[1][: n - LEAD + 1])
    rank = (leads >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = _slide(np.minimum, rank, REACH + 1)
    crossing = np.zeros(n + 2, np.int64)  # passages that would reach into the next text
    inner = offsets[1:-1]
    np.add.at(crossing, np.maximum(inner - PASSAGE + 1, 0), 1)
    np.add.at(crossing, inner, -1)
    least[np.cumsum(crossing)[: len(least)] > 0] = 0
    edge = np.zeros(REACH, np.uint32)
    place = np.flatnonzero(_slide(np.maximum, np.concatenate([edge, least, edge]), REACH + 1) == rank)
    text = np.searchsorted(offsets, place, "right") - 1
    start, stop = surroundings(place, offsets[text], offsets[text + 1])
    clipped = (place - start).astype(np.uint64) * np.uint64(PASSAGE + 1) + (stop - place).astype(np.uint64)
    return place, text, leads[place], span_hashes(sums, start, stop) ^ mix(clipped + np.uint64(1))


def surroundings(place, text_start, text_stop):
    """The bytes of all passages that an anchor can stand for."""
    return np.maximum(place - REACH, text_start), np.minimum(place + PASSAGE, text_stop)


ENTRY = np.dtype([("lead", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("place", "<i8")])


def _pack(entries: np.ndarray) -> bytes:
    """Entries as bytes: 40 bits of both hashes, differences of documents and places.

    The hash bits that name the bucket are others than those kept here.
    """
    planes = [(entries["lead"] >> np.uint64(8 * k)).astype(np.uint8).tobytes() for k in range(5)]
    planes += [(entries["around"] >> np.uint64(8 * k)).astype(np.uint8).tobytes() for k in range(5)]
    for name in ("doc", "place"):
        steps = np.diff(entries[name], prepend=0).view(np.uint8).reshape(-1, 8)
        planes += [steps[:, k].tobytes() for k in range(8)]
    return b"".join(planes)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(26, -1)
    entries = np.zeros(planes.shape[1], ENTRY)
    for k in range(5):
        entries["lead"] |= planes[k].astype(np.uint64) << np.uint64(8 * k)
        entries["around"] |= planes[5 + k].astype(np.uint64) << np.uint64(8 * k)
    for name, first in (("doc", 10), ("place", 18)):
        entries[name] = np.cumsum(np.ascontiguousarray(planes[first : first + 8].T).view(np.int64).ravel())
    return entries


def _tags(texts: pa.Array, tagged: bool) -> np.ndarray:
    """What the places of each text start from: a hash of the text if ids alone can't tell texts apart."""
    if not tagged:
        return np.zeros(len(texts), np.int64)
    hashes = [xxhash.xxh3_64_intdigest((text or "").encode()) for text in texts.to_pylist()]
    return np.array([(value % TAGS) << PLACE_BITS for value in hashes], np.int64)


def _own(marks: list[int] | None, tag: int) -> list[int]:
    """The marks (twice a place, plus a flag) that belong to the text with this tag, without it."""
    if not tag:
        return marks or []
    return [mark - 2 * tag for mark in marks or () if mark >> (PLACE_BITS + 1) == tag >> PLACE_BITS]


def _deal_anchors(buckets: int, tagged: bool):
    """Anchors of all texts, packed by the bucket of their lead."""

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(held)
        bucket = ((entries["lead"] >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(ends))
        return pa.RecordBatch.from_arrays(
            [pa.array(full), pa.array([_pack(entries[order[ends[k] : ends[k + 1]]]) for k in full], pa.binary())],
            ["bucket", "packed"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for block in text_blocks(batches):
            data, offsets = text_bytes(block["text"])
            place, text, lead, around = anchors(data, offsets)
            entries = np.zeros(len(place), ENTRY)
            entries["lead"], entries["around"] = lead, around
            entries["doc"] = np.asarray(block["doc_id"])[text]
            entries["place"] = place - offsets[text] + _tags(block["text"], tagged)[text]
            held.append(entries)
            size += len(entries)
            if size >= HELD:
                yield rows(held)
                held, size = [], 0
        if size:
            yield rows(held)

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the anchors of each bucket; rows arrive sorted by bucket."""

    def compared(parts: list[bytes]) -> pa.RecordBatch:
        entries = np.concatenate([_unpack(part) for part in parts])
        entries = entries[np.lexsort((entries["doc"], entries["around"], entries["lead"]))]
        new_lead = np.append(True, entries["lead"][1:] != entries["lead"][:-1])
        new_kind = new_lead | np.append(True, entries["around"][1:] != entries["around"][:-1])
        lead, kind = np.cumsum(new_lead) - 1, np.cumsum(new_kind) - 1
        doc = entries["doc"]
        first = doc[new_kind][kind]
        lead_start = np.flatnonzero(new_lead)
        shared = (np.minimum.reduceat(doc, lead_start) < np.maximum.reduceat(doc, lead_start))[lead]
        several = (np.bincount(lead[new_kind]) > 1)[lead]
        covered = doc > first
        # only the first document with some surroundings has to compare them further
        open_ = ~covered & shared & several
        mark = entries["place"] * 2 + open_
        kept = covered | open_
        return pa.RecordBatch.from_arrays([pa.array(doc[kept]), pa.array(mark[kept])], ["doc_id", "mark"])

    current, parts = None, []
    for batch in batches:
        for bucket, packed in zip(batch["bucket"].to_pylist(), batch["packed"].to_pylist(), strict=True):
            if bucket != current and parts:
                yield compared(parts)
                parts = []
            current = bucket
            parts.append(packed)
    if parts:
        yield compared(parts)


def _suffixes(tagged: bool):
    """The text from each open anchor on, and before it backwards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            ids, places, after, before = [], [], [], []
            rows = zip(*(block[name].to_pylist() for name in ("doc_id", "text", "marks")), _tags(block["text"], tagged).tolist(), strict=True)
            for doc, text, marks, tag in rows:
                raw = text.encode() if text and marks else b""
                for mark in sorted(set(_own(marks, tag))):
                    if mark & 1:
                        place = mark >> 1
                        ids.append(doc)
                        places.append(place + tag)
                        after.append(raw[place : place + PASSAGE])
                        before.append(raw[max(0, place - REACH) : place][::-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array(after, pa.binary()), pa.array(before, pa.binary())],
                ["doc_id", "place", "after", "before"],
            )

    return run


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """The order of rows of big-endian words: by the first word, ties by the next, and so on."""
    order = np.argsort(keys[:, 0], kind="stable")
    for depth in range(1, keys.shape[1]):
        ranked = keys[order]
        new = np.append(True, (ranked[1:, :depth] != ranked[:-1, :depth]).any(axis=1))
        group = np.cumsum(new) - 1
        tied = np.flatnonzero((np.bincount(group) > 1)[group])
        if not len(tied):
            break
        order[tied] = order[tied[np.lexsort((ranked[tied, depth], group[tied]))]]
    return order


def prefix_classes(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted order, common prefix of each string with the one before it, and lengths."""
    room = -(-width // 8) * 8
    size = np.array([len(x) for x in strings], np.int64)
    table = np.frombuffer(b"".join(x.ljust(room, b"\0") for x in strings), np.uint8).reshape(-1, room)
    order = multikey_order(table.view(">u8").astype(np.uint64))
    ranked = table[order]
    differs = np.ones((len(strings), room + 1), bool)
    differs[1:, :room] = ranked[1:] != ranked[:-1]
    common = differs.argmax(axis=1)
    common[0] = -1
    return order, common, size


def _equal_passages(table: pa.Table) -> pa.RecordBatch:
    """Which passages around each anchor an earlier document has, as bits by distance."""
    table = table.sort_by([("doc_id", "ascending")])
    doc = np.asarray(table["doc_id"])
    right, right_common, after = prefix_classes(table["after"].to_pylist(), PASSAGE)
    left, left_common, before = prefix_classes(table["before"].to_pylist(), REACH)
    n = len(doc)
    found = np.zeros(n, np.int64)
    for distance in range(REACH + 1):
        ends, starts = np.empty(n, np.int64), np.empty(n, np.int64)
        ends[right] = np.cumsum(right_common < PASSAGE - distance)
        starts[left] = np.cumsum(left_common < distance)
        fits = np.flatnonzero((after >= PASSAGE - distance) & (before >= distance))
        if len(fits):
            _, first, same = np.unique(ends[fits] * (n + 1) + starts[fits], return_index=True, return_inverse=True)
            found[fits] |= (doc[fits] > doc[fits[first[same]]]).astype(np.int64) << distance
    hit = found != 0
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[hit]), pa.array(np.asarray(table["place"])[hit]), pa.array(found[hit])],
        ["doc_id", "place", "distances"],
    )


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the suffixes with equal leads; rows arrive sorted by lead."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) < SORTED:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        leads = table["lead"]
        cut = table.num_rows - 1
        last = leads[cut].as_py()
        while cut and leads[cut - 1].as_py() == last:
            cut -= 1
        if cut:
            yield _equal_passages(table.slice(0, cut))
        held = table.slice(cut).to_batches()
    if held:
        yield _equal_passages(pa.Table.from_batches(held))


def _removed(size: int, marks: list[int], places: list[dict]) -> np.ndarray:
    """Which bytes of a text of ``size`` bytes go."""
    change = np.zeros(size + 1, np.int64)
    whole = np.array([mark >> 1 for mark in marks if not mark & 1], np.int64)
    start, stop = surroundings(whole, 0, size)
    np.add.at(change, start, 1)
    np.add.at(change, stop, -1)
    for row in places:
        for distance in range(REACH + 1):
            if row["distances"] >> distance & 1:
                change[row["place"] - distance] += 1
                change[row["place"] - distance + PASSAGE] -= 1
    return np.cumsum(change[:size]) > 0


def _cut(tagged: bool):
    """Each text without the passages that earlier documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sizes, removed, spans, kept = [], [], [], []
            rows = zip(*(block[name].to_pylist() for name in ("text", "marks", "places")), _tags(block["text"], tagged).tolist(), strict=True)
            for text, marks, places, tag in rows:
                raw = (text or "").encode()
                marks, places = _own(marks, tag), places or []
                if tag:
                    places = [row | {"place": row["place"] - tag} for row in places if row["place"] >> PLACE_BITS == tag >> PLACE_BITS]
                gone = _removed(len(raw), marks, places) if marks or places else np.zeros(len(raw), bool)
                sizes.append(len(raw))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
                kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes() if removed[-1] else raw)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
            )

    return run


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_bytes)`` for each row of ``docs(doc_id, text)``.

    A byte goes when it lies in 50 bytes of its text (UTF-8) that also occur in a
    document with a smaller ``doc_id``; texts are judged as given, not as cut. What
    is left can end within a character, so it is binary. A null text is empty. A row
    without ``doc_id`` stays whole and removes nothing elsewhere. Rows that share a
    ``doc_id`` remove nothing from each other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // (TEXT_PER_ANCHOR * ANCHORS_PER_BUCKET)
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    tagged = not repeated.isEmpty()
    marks = (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_deal_anchors(buckets, tagged), "bucket long, packed binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_meet, "doc_id long, mark long")
        .groupBy("doc_id")
        .agg(F.collect_list("mark").alias("marks"))
    )
    # both uses below read this join's shuffled texts: a filter on one would shuffle them again
    marked = docs.join(marks, "doc_id", "left")
    places = (
        marked.mapInArrow(_suffixes(tagged), "doc_id long, place long, after binary, before binary")
        .withColumn("lead", F.substring("after", 1, LEAD))
        .repartitionByRange("lead")
        .sortWithinPartitions("lead")
        .mapInArrow(_compare_suffixes, "doc_id long, place long, distances long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "distances")).alias("places"))
    )
    return marked.join(places, "doc_id", "left").mapInArrow(
        _cut(tagged), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    )
