"""Ranked search against scores added up query by query in plain Python."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from linetally.llm.lexical_search import ranked_search, share_terms


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, queries, top):
    words = {doc: terms(text) for doc, text in docs}
    n_docs, n_words = sum(bool(x) for x in words.values()), sum(map(len, words.values()))
    found = []
    for item, text in queries:
        scores = []
        for doc, own in words.items():
            length = 100 - 50 + (50 * len(own) * n_docs) // n_words
            score = 0
            for term in set(terms(text)) & set(own):
                df, tf = sum(term in x for x in words.values()), own.count(term)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * ((1000000000 * tf) // (1000 * tf + 20 * length))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with frequent words, copies (equal scores), null, empty and long ones."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("Ab", "é", "x1", "日", "the") for b in "abcdefgh"]
    weights = [1 / (k + 1) for k in range(len(words))]
    draw = lambda n: " ,".join(rng.choices(words, weights, k=n))
    docs = [(k, draw(rng.randint(1, 60))) for k in range(150)] + [(k, "AbA xx; abA!") for k in range(200, 260)]
    docs += [(300, None), (301, ""), (302, " .,-"), (303, draw(20_000))]
    queries = [(k, draw(rng.randint(1, 25))) for k in range(30)] + [(40, None), (41, "--"), (42, "unheard-of"), (43, "aba ABA")]
    return docs, queries


@pytest.mark.parametrize("top, pass_terms", [(50, 50_000), (3, 50_000), (50, 30)])
def test_best_documents_equal_a_plain_search(spark, texts, top, pass_terms):
    docs, queries = texts
    table = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, n int, terms string").repartition(4)
    items = spark.createDataFrame([(*row, "y") for row in queries], "item_id long, text string, rank string")
    found = ranked_search(table, items, top, pass_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, top)


def test_shared_sums_give_each_query_its_own_total():
    rng = random.Random(2)
    queries = [rng.sample(range(40), rng.randint(1, 20)) for _ in range(60)] + [list(range(30))] * 2
    plan = share_terms(queries, 40)
    scores = np.zeros((plan.n_scores, 5), np.int64)
    scores[:40] = np.arange(200).reshape(40, 5) ** 2
    expected = [scores[query].sum(axis=0).tolist() for query in queries]
    assert plan.totals(scores).tolist() == expected
    additions = plan.n_scores - 40 + len(plan.parts) - len(queries)
    assert additions < 0.8 * sum(len(query) - 1 for query in queries)
    assert len(plan.parts) - plan.first[-1] == 1  # equal queries are one node


def test_rows_without_an_id_and_repeated_ones(spark):
    docs = spark.createDataFrame([(None, "sun"), (5, "sun"), (5, "sun"), (6, "moon stars")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "sun"), (1, "sun"), (2, "moon"), (2, "stars"), (None, "sun")], "item_id long, text string")
    found = sorted(ranked_search(docs, items).collect(), key=lambda r: (r["item_id"], r["rank"]))
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [(1, 1, 5), (1, 2, 5), (1, 3, None), (2, 1, 6)]


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "sun")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "sun")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).isEmpty()
    assert ranked_search(docs, items.limit(0)).isEmpty()
    assert ranked_search(docs.withColumn("text", docs.text.substr(9, 1)), items).isEmpty()
