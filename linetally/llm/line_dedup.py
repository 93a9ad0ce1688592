"""Removal of lines that many documents share.

Spark counts the documents of each line. The lines found often enough are placed
in shards of a minimal perfect hash, each with a fingerprint, the number of
documents and the document that keeps the line. Documents then probe these arrays
where their text is read, so no line is joined with a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.columns import with_results_of_passes, with_text_results
from linetally.llm.perfect_hash import PerfectHash, build
from linetally.llm.textbytes import WHITE_SPACE, text_blocks
from linetally.plans.workspace import materialize, new_scratch

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
SHARD_LINES = 100_000
#: shards sent to every executor at once; their arrays hold about 17 bytes a line
SHARDS_PER_PASS = 20


def line_key(line: bytes) -> bytes | None:
    """The line without outer white space, A-Z in lower case; None if it is too short."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < MIN_CHARACTERS or len(key.decode()) < MIN_CHARACTERS:
        return None
    return key


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        docs, hashes = [], []
        for doc, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist(), strict=True):
            if doc is None or not text:
                continue
            keys = {key for line in text.encode().split(b"\n") if (key := line_key(line)) is not None}
            docs.extend([doc] * len(keys))
            hashes.extend(xxhash.xxh3_128_digest(key) for key in keys)
        pairs = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), pa.array(docs, pa.int64())],
            ["line", "print", "doc_id"],
        )


def shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(line, print, documents, keeper)`` of each line in that many documents.

    ``line`` and ``print`` are halves of a 128-bit hash of the key, ``keeper`` is
    the largest ``doc_id`` that holds it.
    """
    return (
        docs.select("doc_id", "text")
        .mapInArrow(_shared_keys, "line long, print long, doc_id long")
        .distinct()
        .groupBy("line", "print")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )


def _shard(table: pa.Table) -> pa.Table:
    """One shard: the bit arrays of its hash, and arrays in the order of its indexes."""
    lines = np.asarray(table["line"]).view(np.uint64)
    levels = build(lines)
    index = PerfectHash(levels).indexes(lines)
    prints, keepers = np.zeros(len(lines), np.int64), np.zeros(len(lines), np.int64)
    counts = np.zeros(len(lines), np.int64)
    prints[index] = np.asarray(table["print"])
    keepers[index] = np.asarray(table["keeper"])
    counts[index] = np.asarray(table["documents"])
    return pa.table(
        {
            "shard": table["shard"][:1],
            "sizes": pa.array([[len(bits) for bits in levels]], pa.list_(pa.int64())),
            "bits": pa.array([np.packbits(np.concatenate(levels)).tobytes()]),
            "prints": pa.array([prints.tobytes()]),
            "keepers": pa.array([keepers.tobytes()]),
            "counts": pa.array([counts.tobytes()]),
        }
    )


class LineIndex:
    """The shards of the shared lines as sent to the tasks; expanded once per process."""

    def __init__(self, rows: list, shards: int):
        self.rows, self.count, self.shards = rows, shards, None  # ``shards``: of all passes

    def __getstate__(self):
        return {"rows": self.rows, "count": self.count, "shards": None}

    def _expand(self) -> None:
        self.shards = {}
        for row in self.rows:
            flat = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
            levels = np.split(flat, np.cumsum(row["sizes"])[:-1])
            arrays = (np.frombuffer(row[name], np.int64) for name in ("prints", "keepers"))
            self.shards[row["shard"]] = (PerfectHash(levels), *arrays)

    def keepers(self, lines: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line the document that keeps it, and whether it is a shared line."""
        if self.shards is None:
            self._expand()
        found, shared = np.full(len(lines), -1, np.int64), np.zeros(len(lines), bool)
        shard = lines % max(1, self.count)
        for k, (hashed, fingerprints, keepers) in self.shards.items():
            own = np.flatnonzero(shard == k)
            index = hashed.indexes(lines[own].view(np.uint64))
            hit = (index >= 0) & (fingerprints[index] == prints[own])
            found[own[hit]], shared[own[hit]] = keepers[index[hit]], True
        return found, shared


def _without_lines(texts: list, is_dropped) -> dict[str, pa.Array]:
    """The texts without the lines that ``is_dropped`` marks among all keyed lines."""
    split = [(text or "").encode().split(b"\n") for text in texts]
    owners, places, hashes = [], [], []
    for i, lines in enumerate(split):
        for j, line in enumerate(lines):
            key = line_key(line)
            if key is not None:
                owners.append(i)
                places.append(j)
                hashes.append(xxhash.xxh3_128_digest(key))
    pairs = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
    dropped = np.flatnonzero(is_dropped(np.array(owners, np.int64), pairs[:, 0].copy(), pairs[:, 1].copy()))
    n_dropped = np.bincount(np.array(owners, np.int64)[dropped], minlength=len(texts))
    kept = list(texts)
    gone: dict[int, set[int]] = {}
    for k in dropped:
        gone.setdefault(owners[k], set()).add(places[k])
    for i, places_gone in gone.items():
        kept[i] = b"\n".join(x for j, x in enumerate(split[i]) if j not in places_gone).decode()
    return {
        "text": pa.array(kept, pa.string()),
        "n_lines": pa.array([len(lines) for lines in split], pa.int64()),
        "n_dropped": pa.array(n_dropped.astype(np.int64)),
    }


RESULTS = "text string, n_lines long, n_dropped long"


def drop_shared_lines(
    docs: DataFrame, shard_lines: int = SHARD_LINES, shards_per_pass: int = SHARDS_PER_PASS
) -> DataFrame:
    """``docs`` with ``text`` cut to its own lines, ``n_lines`` before and ``n_dropped``.

    A line of 20 or more characters (compared without outer white space, A-Z in
    lower case) that three or more documents hold stays only in the one with the
    largest ``doc_id``, there with all its repeats. A text that loses every line is
    empty; a null text stays null and counts as one empty line. Rows without a
    ``doc_id`` are left as they are, since they can't be told apart. Rows that share a ``doc_id`` are
    one document. Columns named like a result are replaced, all others pass through.

    The shared lines are dealt to shards of about ``shard_lines``. Documents probe
    ``shards_per_pass`` of them in each pass over the texts, so memory stays bounded
    however many lines are shared.
    """
    spark = docs.sparkSession
    scratch = new_scratch(spark, "line-dedup")
    shared = materialize(shared_lines(docs), f"{scratch}/shared")
    shards = max(1, -(-shared.count() // shard_lines))
    arrays = materialize(
        shared.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInArrow(
            _shard, "shard int, sizes array<long>, bits binary, prints binary, keepers binary, counts binary"
        ),
        f"{scratch}/shards",
    ).drop("counts")

    def passes():
        for start in range(0, shards, shards_per_pass):
            rows = arrays.where(F.col("shard").between(start, start + shards_per_pass - 1)).collect()
            index = spark.sparkContext.broadcast(LineIndex([row.asDict() for row in rows], shards))
            yield _drop_pass(index, first=start == 0)

    return with_results_of_passes(docs, RESULTS, passes())


def _drop_pass(index, first: bool):
    """Drop the lines that the index knows, in addition to those of earlier passes."""

    def compute(block: pa.RecordBatch) -> dict[str, pa.Array]:
        ids = np.array([-1 if x is None else x for x in block["doc_id"].to_pylist()], np.int64)
        known = np.asarray(block["doc_id"].is_valid())

        def is_dropped(owners, lines, prints):
            keepers, found = index.value.keepers(lines, prints)
            return found & known[owners] & (keepers != ids[owners])

        found = _without_lines(block["text"].to_pylist(), is_dropped)
        if not first:
            found["n_lines"] = block["n_lines"]
            found["n_dropped"] = pc.add(found["n_dropped"], block["n_dropped"])
        return found

    return compute


def _with_lines_back(block: pa.RecordBatch) -> dict[str, pa.Array]:
    """Merge the returned lines into what is left of each text, at their old places."""
    texts = []
    for text, before, back in zip(*(block[name].to_pylist() for name in ("text", "before", "back")), strict=True):
        returned = {(half["line"], half["print"]) for half in back}
        left, merged = text.split("\n") if text else [], []
        for line in before.split("\n"):
            if left and line == left[0]:
                merged.append(left.pop(0))
            elif (key := line_key(line.encode())) is not None:
                if tuple(np.frombuffer(xxhash.xxh3_128_digest(key), np.int64).tolist()) in returned:
                    merged.append(line)
        texts.append("\n".join(merged))
    return {"text": pa.array(texts, pa.string())}


def return_lost_lines(docs: DataFrame, before: DataFrame) -> DataFrame:
    """``docs`` with the lines that only removed documents were left to hold.

    ``before(doc_id, text)`` are the documents before ``drop_shared_lines``, ``docs`` those
    that are left after whole documents were removed from its result. A line that some of
    ``docs`` had before, and that none has now, goes back to its old place in the one with
    the largest ``doc_id``. Documents without a ``doc_id``, or with a repeated one, get no line back.
    """
    pairs, folder = "line long, print long, doc_id long", new_scratch(docs.sparkSession, "lost-lines")
    before = before.select("doc_id", "text")
    once = before.groupBy("doc_id").count().where("count = 1").join(docs, "doc_id", "left_semi").select("doc_id")
    held = docs.select("doc_id", "text").mapInArrow(_shared_keys, pairs).select("line", "print")
    lost = materialize(
        before.mapInArrow(_shared_keys, pairs)
        .join(once, "doc_id", "left_semi")
        .groupBy("line", "print")
        .agg(F.max("doc_id").alias("doc_id"))
        .join(held.distinct(), ["line", "print"], "left_anti")
        .select("line", "print", "doc_id"),
        f"{folder}/lines",
    )
    if lost.isEmpty():
        return docs
    back = lost.groupBy("doc_id").agg(F.collect_list(F.struct("line", "print")).alias("back"))
    parts = back.join(docs.select("doc_id", "text"), "doc_id").join(
        before.withColumnRenamed("text", "before"), "doc_id"
    )
    merged = with_text_results(parts, "text string", _with_lines_back)
    whole = materialize(merged.select(F.col("doc_id").alias("whole_id"), F.col("text").alias("whole_text")), f"{folder}/texts")
    text = F.coalesce(whole["whole_text"], docs["text"]).alias("text")
    return docs.join(whole, docs["doc_id"] == whole["whole_id"], "left").select(
        *(text if name == "text" else docs[name] for name in docs.columns)
    )
