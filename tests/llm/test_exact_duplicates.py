"""Exact duplicates against a plain-Python grouping of small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from linetally.llm.exact_duplicates import exact_duplicates

HOT = "a text that very many documents share"
TEXTS = {1: "b c", 2: "bc", 3: " b\tc \n", 4: None, 5: "", 6: "\x0b\x0c\r", 7: "B c", 8: "é" * 9, 9: "x" * 100_000, 10: "b c"}
TEXTS |= {k: HOT if k % 2 else HOT + " " * (k % 7) for k in range(20, 80)}


@pytest.mark.parametrize("support", [0.9, 0.1, 0.0002])
def test_groups_equal_a_plain_grouping(spark, support):
    groups = defaultdict(list)
    for doc, text in TEXTS.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(doc)
    expected = set()
    for bare, docs in groups.items():
        keep = min(docs, key=lambda doc: (-len(TEXTS[doc] or ""), doc))
        digest = hashlib.sha256(bare.encode()).hexdigest()
        expected |= {(doc, keep, len(docs), doc == keep, digest) for doc in docs}
    # columns named like those that the operation makes
    rows = [(doc, text, "x", "y", 1) for doc, text in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, place string, kept int")
    found = exact_duplicates(docs.repartition(5), support)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("support", [0.9, 0.0002])
def test_one_of_fully_equal_rows_stays(spark, support):
    rows = [(None, "a"), (None, "a"), (3, "a"), (3, "a"), (4, "a"), (5, "b"), (5, "c"), (None, "d"), (None, "d")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), support).collect()
    assert len(found) == len(rows)
    assert sorted((r["doc_id"] or 0, r["group_size"]) for r in found if r["kept"]) == [(0, 2), (3, 5), (5, 1), (5, 1)]


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_no_python_in_the_plan(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    assert "Python" not in exact_duplicates(rows)._jdf.queryExecution().toString()
