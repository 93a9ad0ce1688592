"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

Each document gets a signature of 60 symbols of 16 bits, one per hash function.
Two documents of similarity ``s`` differ in a share ``1 - s`` of the symbols. The
signature is split into 12 chunks of 5 symbols. By the pigeonhole principle, two
signatures that differ in at most 23 symbols have a chunk with at most one
differing symbol; leaving out each symbol of a chunk in turn gives the keys under
which such chunks meet. At a similarity of 0.75, five in a million pairs meet
under no key; above it, fewer. Every candidate is then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.components import connected_components
from linetally.llm.textbytes import (
    LOWER,
    NOT_SPACE,
    find_words,
    mix,
    text_blocks,
    text_bytes,
    window_hashes,
)
from linetally.plans.workspace import materialize, new_scratch

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SYMBOLS = 12, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: signatures this far apart are not compared further: at a similarity of 0.75 a
#: pair differs in 15 symbols on average and in more than 30 twice in a hundred thousand
MOST_DIFFERING = 30
#: members compared with one copy of a leader's text, and members of a block
MEMBERS_PER_TASK = 500

_XOR = (mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_TIMES = (mix(np.arange(101, SYMBOLS + 101, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(batch: pa.RecordBatch, column: str = "text") -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block."""
    data, offsets = text_bytes(batch.column(column))
    words = find_words(LOWER[data], offsets, NOT_SPACE)
    for i in range(batch.num_rows):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        yield np.unique(window_hashes(own, min(SHINGLE_WORDS, len(own)))) if len(own) else own


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 60 symbols of a set that isn't empty."""
    least = np.full(SYMBOLS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 4096):
        part = (values[None, start : start + 4096] ^ _XOR[:, None]) * _TIMES[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (mix(least.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """60 keys per signature: each chunk with each one of its symbols left out."""
    symbols = signatures.astype(np.uint64).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
    keys = np.empty((len(signatures), CHUNKS, CHUNK_SYMBOLS), np.uint64)
    for skip in range(CHUNK_SYMBOLS):
        key = np.zeros(symbols.shape[:2], np.uint64)
        for k in range(CHUNK_SYMBOLS):
            if k != skip:
                key = (key << np.uint64(16)) | symbols[:, :, k]
        salt = mix(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(skip + 1))
        keys[:, :, skip] = mix(key ^ salt)
    return keys.reshape(len(signatures), SYMBOLS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        n = block.num_rows
        sizes = np.zeros(n, np.int64)
        prints = np.zeros((n, 2), np.uint64)
        signatures = np.zeros((n, SYMBOLS), np.uint16)
        for i, shingles in enumerate(shingle_sets(block)):
            sizes[i] = len(shingles)
            if len(shingles):
                prints[i] = shingles.sum(), mix(shingles).sum()
                signatures[i] = signature(shingles)
        yield pa.RecordBatch.from_arrays(
            [
                block["doc_id"],
                pa.array(sizes),
                pa.array(prints[:, 0].copy().view(np.int64)),
                pa.array(prints[:, 1].copy().view(np.int64)),
                pa.array([s.tobytes() for s in signatures], pa.binary()),
                pa.ListArray.from_arrays(
                    np.arange(n + 1, dtype=np.int32) * SYMBOLS,
                    pa.array(chunk_keys(signatures).reshape(-1).view(np.int64)),
                ),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature", "keys"],
        )


def _alike(a: np.ndarray, b: np.ndarray, share: float) -> bool:
    """Whether two sets have at least this Jaccard similarity, and something in common."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and common >= share * (len(a) + len(b) - common)


def _confirm(share: float):
    """Compare each text with the leader's that stand before it (several if rows share its id)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own, compared = None, [], False
        for block in text_blocks(batches):
            a, b = [], []
            rows = zip(
                block["leader"].to_pylist(), block["id"].to_pylist(), shingle_sets(block), strict=True
            )
            for group, doc, shingles in rows:
                if doc == group:
                    if group != leader or compared:
                        leader, own, compared = group, [], False
                    own.append(shingles)
                elif group == leader:
                    compared = True
                    if any(_alike(other, shingles, share) for other in own):
                        a.append(group)
                        b.append(doc)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def confirm_links(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(leader, id)`` whose full shingle sets are similar enough, as ``(a, b)``.

    A leader's text is sent once for every 500 of its members, and sorted
    before them, so a task holds one leader's set at a time.
    """
    parts = pairs.groupBy("leader").agg(
        F.ceil(F.count("*") / F.lit(MEMBERS_PER_TASK)).cast("int").alias("parts")
    )
    members = pairs.join(parts, "leader").select(
        "leader", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id"
    )
    leaders = parts.select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("leader").alias("id")
    )
    return (
        members.union(leaders)
        .join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
        .select("leader", "part", (F.col("id") != F.col("leader")).alias("member"), "id", "text")
        .repartition("leader", "part")
        .sortWithinPartitions("leader", "part", "member")
        .select("leader", "id", "text")
        .mapInArrow(_confirm(similarity), "a long, b long")
    )


def _symbols(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _pair_with_hub(table: pa.Table) -> pa.Table:
    """Pairs of a bucket's most typical member with those of other components.

    Of edited copies, the least edited one shares most symbols with all others.
    """
    ids, component, symbols = np.asarray(table["id"]), np.asarray(table["component"]), _symbols(table)
    ranked = np.sort(symbols, axis=0)
    # the value that half of the members have, if there is one, is also the median
    typical = (symbols == ranked[len(ranked) // 2]).sum(axis=1)
    hub = np.lexsort((ids, -typical))[0]
    other = ids[component != component[hub]]
    low, high = np.minimum(other, ids[hub]), np.maximum(other, ids[hub])
    return pa.table({"leader": pa.array(low), "id": pa.array(high)})


def _compare_blocks(share: float):
    """Links between the members of two blocks of a bucket, on their full shingle sets.

    Only members of different components with near signatures are compared, and a
    pair that meets in several buckets in the first of them only. A member is linked
    with each other component once, so links stay few however large the bucket is.
    """

    def run(table: pa.Table) -> pa.Table:
        side, slot = np.asarray(table["side"]), table["slot"][0].as_py()
        ids, component, symbols = np.asarray(table["id"]), np.asarray(table["component"]), _symbols(table)
        sets = [x for block in text_blocks(iter(table.combine_chunks().to_batches())) for x in shingle_sets(block)]
        sizes = np.array([len(x) for x in sets])
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in left:
            # a block compared with itself holds each pair twice, two blocks hold it once
            other = right[(component[right] != component[i]) & ((side[i] == 0) | (ids[right] > ids[i]))]
            equal = symbols[other] == symbols[i]
            near = equal.sum(axis=1) >= SYMBOLS - MOST_DIFFERING
            other, chunks = other[near], equal[near].reshape(-1, CHUNKS, CHUNK_SYMBOLS)
            alike = chunks.sum(axis=2)
            first = (alike >= CHUNK_SYMBOLS - 1).argmax(axis=1)
            rows = np.arange(len(other))
            skipped = np.where(alike[rows, first] == CHUNK_SYMBOLS, 0, chunks[rows, first].argmin(axis=1))
            other = other[first * CHUNK_SYMBOLS + skipped == slot]
            if not len(other):
                continue
            shingles = np.concatenate([sets[j] for j in other])
            at = np.minimum(np.searchsorted(sets[i], shingles), sizes[i] - 1)
            common = np.add.reduceat(sets[i][at] == shingles, np.cumsum(sizes[other]) - sizes[other], dtype=np.int64)
            linked = other[common >= share * (sizes[i] + sizes[other] - common)]
            linked = linked[np.unique(component[linked], return_index=True)[1]]
            a.append(np.full(len(linked), ids[i]))
            b.append(ids[linked])
        return pa.table({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    return run


def _divided_buckets(buckets: DataFrame, components: DataFrame, leaders: DataFrame) -> DataFrame:
    """Members, with signatures, of the buckets that still hold several components.

    ``parts`` is the number of blocks that a bucket is cut into, ``own`` the member's.
    """
    placed = buckets.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    divided = (
        placed.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low < high AND n > 2")
        .select("key", F.ceil(F.col("n") / F.lit(MEMBERS_PER_TASK)).cast("int").alias("parts"))
    )
    return (
        placed.join(divided, "key")
        .withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .join(leaders.select(F.col("doc_id").alias("id"), "signature"), "id")
    )


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Documents are linked when their sets of five-word shingles (words of the text
    with A-Z in lower case, ended by white space) have a Jaccard similarity of at
    least ``similarity``. A component is named by its smallest ``doc_id``, and that
    document is the one kept. A text with fewer than five words is one shingle; a
    null text or one without words has none and is linked with nothing. Rows that
    share a ``doc_id`` share its component. A row without a ``doc_id`` is kept with
    a null component. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = new_scratch(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    sketches = materialize(
        docs.mapInArrow(
            _sketch,
            "doc_id long, n_shingles long, set_a long, set_b long, signature binary, keys array<long>",
        ),
        f"{scratch}/sketches",
    )
    filled = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    # documents with equal sets are one class, which its smallest doc_id stands for
    classes = materialize(
        filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("leader")),
        f"{scratch}/classes",
    )
    leaders = filled.join(
        classes.select(F.col("leader").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "left_semi"
    )
    keyed = leaders.select(F.posexplode("keys").alias("slot", "key"), F.col("doc_id").alias("id"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    buckets = materialize(keyed.join(shared.select("key", "leader"), "key"), f"{scratch}/buckets")

    tested = buckets.where("leader <> id").select("leader", "id").distinct()
    # rows that share a doc_id but not their shingles belong together as well
    several = filled.groupBy("doc_id").agg(F.min("set_a").alias("low"), F.max("set_a").alias("high")).where("low < high")
    same_id = (
        filled.join(several, "doc_id", "left_semi")
        .join(classes, ["set_a", "set_b", "n_shingles"])
        .select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    )
    links = materialize(confirm_links(tested, docs, similarity).union(same_id), f"{scratch}/links-1")
    components = connected_components(links)

    # buckets that their first member did not unite are tried with their most typical one
    hubs = materialize(
        _divided_buckets(buckets, components, leaders)
        .groupBy("key", "own")
        .applyInArrow(_pair_with_hub, "leader long, id long")
        .distinct()
        .join(tested, ["leader", "id"], "left_anti"),
        f"{scratch}/hubs",
    )
    more = materialize(confirm_links(hubs, docs, similarity), f"{scratch}/links-2")
    links = links.union(more)
    components = connected_components(links)

    # members that are still apart are compared with each other, in blocks
    own, other = F.col("own"), F.col("other")
    more = materialize(
        _divided_buckets(buckets, components, leaders)
        .join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("side", F.when(own == other, 2).when(own < other, 0).otherwise(1))
        .groupBy("key", F.least(own, other), F.greatest(own, other))
        .applyInArrow(_compare_blocks(similarity), "a long, b long"),
        f"{scratch}/links-3",
    )
    if not more.isEmpty():
        components = connected_components(links.union(more))

    named = classes.join(components.withColumnRenamed("id", "leader"), "leader", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "leader").alias("component")
    )
    return sketches.drop("signature", "keys").join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
