"""The pipeline from documents to sequences on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from linetally.llm.line_dedup import drop_shared_lines, return_lost_lines

LINE = "this made-up line stands in several texts"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(name: str, lines: int) -> str:
    """Lines of ten words that no other text has."""
    return "\n".join(" ".join(f"{name}{k}x{i}" for i in range(10)) for k in range(lines))


def run_stages(spark, tmp_path, rows, last):
    """The texts that are left after each stage up to ``last``."""
    table = spark.createDataFrame([(doc, text, "en", "web", 0) for doc, text in rows], SCHEMA)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose("bench", 2))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        if name == last:
            return sorted((row["doc_id"], row["text"]) for row in docs.collect())


def test_a_line_stays_when_the_copy_that_held_it_goes(spark, tmp_path):
    copy, other = f"{prose('a', 12)}\n{LINE}", f"{LINE}\n{prose('b', 12)}"
    left = run_stages(spark, tmp_path, [(1, copy), (2, other), (3, copy)], "near-duplicates")
    assert left == [(2, prose("b", 12)), (3, copy)]


def test_one_of_several_equal_documents_stays_whole(spark, tmp_path):
    text = prose("a", 12)
    left = run_stages(spark, tmp_path, [(1, text), (2, text), (3, text), (3, text), (4, None)], "near-duplicates")
    assert left == [(3, text)]


def test_every_line_of_a_surviving_document_is_held(spark, tmp_path):
    rng = random.Random(6)
    shared = [f"{LINE} number {k} of the made-up ones" for k in range(30)]
    rows = []
    for group in range(30):
        own = prose(f"g{group}", 12).split("\n")
        for _ in range(rng.randint(1, 3)):  # near copies, each with other shared lines
            rows.append((rng.randrange(10**6), "\n".join(own + rng.sample(shared, 2))))
    left = run_stages(spark, tmp_path, rows, "near-duplicates")
    before, held = dict(rows), {line for _, text in left for line in text.split("\n")}
    assert len(left) == 30
    assert {line for doc, _ in left for line in before[doc].split("\n")} <= held


def test_lost_lines_go_back_to_their_place(spark):
    rows = [(1, f"first\n{LINE}\nlast"), (2, f"\n{LINE.upper()}\n\n{LINE}"), (3, LINE), (4, "other text"), (None, LINE)]
    before = spark.createDataFrame(rows, "doc_id long, text string")
    cut = drop_shared_lines(before).select("text", "doc_id")
    assert sorted(r["text"] for r in return_lost_lines(cut, before).collect()) == sorted(r["text"] for r in cut.collect())
    left = cut.where("doc_id IN (1, 2, 4)")
    found = {r["doc_id"]: r["text"] for r in return_lost_lines(left, before).collect()}
    assert found == {1: "first\nlast", 2: rows[1][1], 4: "other text"}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_nothing_to_pack(spark, tmp_path, rows):
    table = spark.createDataFrame([(*row, "en", "web", 0) for row in rows], SCHEMA)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
