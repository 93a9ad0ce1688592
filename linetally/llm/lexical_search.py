"""Ranked search of many queries at once, with the work they share done once.

Queries that hold the same terms would add up the same term scores again and again.
So pairs of terms that several queries share become nodes of their own, pairs of
nodes and terms again, until nothing is shared any more. For each document a node's
score is computed once, from its two parts, and every query adds up a few nodes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.textbytes import ALPHANUMERIC, LOWER, find_words, text_blocks, text_bytes
from linetally.plans.workspace import materialize, new_scratch

TOP = 50
#: distinct terms of the queries searched in one pass over the documents, added up per query
PASS_TERMS = 50_000
#: bytes of term and node scores held at once by a task
SCORE_BYTES = 32 << 20
#: groups in which the best of each task meet before the last comparison
MERGE_GROUPS = 64


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts as hashes, and the first term of each text (and the end)."""
    data, offsets = text_bytes(texts)
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    return words.hashes, words.first


@dataclass
class QueryPlan:
    """What a set of queries adds up: shared nodes level by level, then each query's own parts.

    Scores 0 to ``n_terms - 1`` are those of the terms. Each level adds one score for
    each of its pairs, all of earlier scores.
    """

    n_terms: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    first: np.ndarray

    @property
    def n_scores(self) -> int:
        return self.n_terms + sum(len(left) for left, _ in self.levels)

    def totals(self, scores: np.ndarray) -> np.ndarray:
        """Each query's sum (row) for each document (column); fills the nodes of ``scores``."""
        at = self.n_terms
        for left, right in self.levels:
            np.add(scores[left], scores[right], out=scores[at : at + len(left)])
            at += len(left)
        return np.add.reduceat(scores[self.parts], self.first, axis=0)


def share_terms(queries: list[list[int]], n_terms: int) -> QueryPlan:
    """Find the sums that several queries share. Each query is a non-empty set of term numbers.

    Terms are put in the order of how many queries hold them, so that shared ones stand
    together. In each round the neighbours that stand together in the most queries are
    joined, each term or node with one other at most.
    """
    holders = Counter(term for query in queries for term in query)
    left = [sorted(query, key=lambda term: (-holders[term], term)) for query in queries]
    levels, size = [], n_terms
    while True:
        pairs = Counter(pair for query in left for pair in zip(query, query[1:]))
        taken, nodes = set(), {}
        for (a, b), n in sorted(pairs.items(), key=lambda pair: (-pair[1], pair[0])):
            if n < 2:
                break
            if a not in taken and b not in taken:
                taken |= {a, b}
                nodes[a, b] = size + len(nodes)
        if not nodes:
            break
        levels.append(tuple(np.array(side, np.int64) for side in zip(*nodes)))
        size += len(nodes)
        for k, query in enumerate(left):
            joined, at = [], 0
            while at < len(query):
                node = nodes.get((query[at], query[at + 1])) if at + 1 < len(query) else None
                joined.append(query[at] if node is None else node)
                at += 1 if node is None else 2
            left[k] = joined
    first = np.cumsum([0, *(len(query) for query in left[:-1])])
    return QueryPlan(n_terms, levels, np.array([x for query in left for x in query], np.int64), first)


def _query_passes(queries: DataFrame, pass_terms: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Query ids and their distinct terms, in passes of bounded size."""
    rows = queries.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").orderBy("item_id")
    ids, terms, size = [], [], 0
    for row in rows.toLocalIterator():
        own = np.unique(terms_of(pa.array([row["text"]]))[0])
        if not len(own):
            continue
        if ids and ids[-1] == row["item_id"]:
            terms[-1] = np.union1d(terms[-1], own)
            continue
        if ids and size + len(own) > pass_terms:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(row["item_id"])
        terms.append(own)
        size += len(own)
    if ids:
        yield ids, terms


def _postings(vocabulary: np.ndarray):
    """Count the terms of each text, and those of the vocabulary one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, first = terms_of(block["text"])
            term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[term] == hashes
            text = np.repeat(np.arange(block.num_rows), np.diff(first))[known]
            pairs, counts = np.unique(text * len(vocabulary) + term[known], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(block.num_rows + 1) * len(vocabulary)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"],
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(ends, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                ],
                ["doc_id", "n", "terms", "counts"],
            )

    return run


def _best(items: np.ndarray, scores: np.ndarray, docs: np.ndarray, known: np.ndarray, top: int) -> np.ndarray:
    """The places of each item's ``top`` entries: high scores first, then small ids, no id last."""
    order = np.lexsort((docs, ~known, -scores, items))
    ordered = items[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < top]


def _search(plan: QueryPlan, ids: np.ndarray, weights: np.ndarray, n_docs: int, n_words: int, top: int):
    """The best documents of a task for each query."""
    rows_at_once = max(1, SCORE_BYTES // (8 * plan.n_scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]
        least = np.ones(len(ids), np.int64)  # a score below this one can't be among the best
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                block = batch.slice(start, rows_at_once)
                terms, counts = block["terms"], block["counts"].flatten()
                held = np.diff(np.asarray(terms.offsets))
                text = np.repeat(np.arange(block.num_rows), held)
                term, tf = np.asarray(terms.flatten()), np.asarray(counts).astype(np.int64)
                length = 50 + (50 * np.asarray(block["n"]) * n_docs) // n_words
                scores = np.zeros((plan.n_scores, block.num_rows), np.int64)
                scores[term, text] = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length[text]))
                totals = plan.totals(scores)
                item, text = np.nonzero(totals >= least[:, None])
                known = np.asarray(block["doc_id"].is_valid())
                names = np.asarray(block["doc_id"].fill_null(0))
                new = item, totals[item, text], names[text], known[text]
                found = [np.concatenate(pair) for pair in zip(found, new, strict=True)]
                best = _best(*found, top)
                found = [column[best] for column in found]
                full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) == top)
                last = np.searchsorted(found[0], full, "right") - 1
                least[full] = found[1][last]
        item, score, doc, known = found
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[item]), pa.array(doc, mask=~known), pa.array(score)], ["item_id", "doc_id", "score"]
        )

    return run


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = TOP, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text)`` for each row of ``queries(item_id, text)``.

    Returns ``(item_id, rank, doc_id, score)``, best first, equal scores by ascending
    ``doc_id``. Terms are runs of digits, letters and characters beyond ASCII, A-Z in
    lower case. A document scores the sum over the query's distinct terms of the term's
    weight times its damped frequency, in whole numbers; documents that hold none of
    them, or only terms of no weight, are left out.

    Null texts have no terms. Queries without an id or a term find nothing; rows that
    share an ``item_id`` are one query with all their terms. Rows of ``docs`` that share
    a ``doc_id`` are ranked one by one, those without any come last among equal scores.
    Other columns are ignored. A large set of queries is searched in passes, each with
    up to ``pass_terms`` terms.
    """
    spark = docs.sparkSession
    scratch = new_scratch(spark, "lexical-search")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for k, (ids, own) in enumerate(_query_passes(queries, pass_terms)):
        vocabulary = np.unique(np.concatenate(own))
        postings = materialize(
            docs.select("doc_id", "text").mapInArrow(
                _postings(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"
            ),
            f"{scratch}/postings-{k}",
        )
        n_docs, n_words = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs:
            break
        holders = np.zeros(len(vocabulary), np.int64)
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders])
        plan = share_terms([np.searchsorted(vocabulary, terms).tolist() for terms in own], len(vocabulary))
        found = found.union(
            postings.where("size(terms) > 0").mapInArrow(
                _search(plan, np.array(ids, np.int64), weights, n_docs, n_words, top),
                "item_id long, doc_id long, score long",
            )
        )
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    for keys in (["item_id", "group"], ["item_id"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))
        found = found.select("*", group) if "group" in keys else found
        found = found.withColumn("rank", rank).where(F.col("rank") <= top)
        found = found.select("item_id", "rank", "doc_id", "score")
    return found
