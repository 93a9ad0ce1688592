"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns the place of every piece in a sequence.
``run`` writes each stage's result as Parquet, so a lost executor costs only the
present stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.decontamination import remove_benchmark_text
from linetally.llm.jobs import tokenizer_file
from linetally.llm.line_dedup import drop_shared_lines, return_lost_lines
from linetally.llm.near_duplicates import near_duplicates
from linetally.llm.packing import cut_pieces, pack_pieces
from linetally.llm.quality_rules import MIN_WORDS, judge_quality
from linetally.plans.workspace import materialize, new_scratch


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their present number of characters, in the given columns."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share.

    A document that loses three quarters of its text or more is a copy of others. It goes
    whole if what is left has fewer words than the quality rules ask for.
    """
    left = drop_shared_lines(docs.withColumn("n_chars", F.length("text")))
    enough = (4 * F.length("text") > F.col("n_chars")) | (F.regexp_count("text", F.lit(r"\S+")) >= MIN_WORDS)
    return _measured(left.where((F.col("n_dropped") == 0) | enough), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the largest ``doc_id``.

    Shared lines were left to the largest ``doc_id`` too, so it mostly holds those of its
    group. Lines that only removed documents held go back to one that had them before.
    """
    groups = near_duplicates(docs).where("doc_id IS NOT NULL").select("doc_id", "component_id")
    last = groups.groupBy("component_id").agg(F.max("doc_id").alias("doc_id"))
    extra = groups.select("doc_id").distinct().join(last, "doc_id", "left_anti")
    kept = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    kept = materialize(_without_repeated_rows(kept), f"{new_scratch(spark, 'one-of-each')}/kept")
    before = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return _measured(return_lost_lines(kept, before), docs.columns)


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One of each set of equal rows with a ``doc_id``; only repeated ids are compared."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).distinct())


def keep_unseen_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _measured(remove_benchmark_text(docs, benchmark), docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    pieces = cut_pieces(docs, tokenizer_file(), tokens=False)
    return pack_pieces(materialize(pieces, f"{new_scratch(spark, 'packing')}/pieces"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", keep_own_lines),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", keep_unseen_text),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scratch = new_scratch(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES[:-1]):
        docs = materialize(stage(spark, docs, tables_dir), f"{scratch}/{k}")
    return STAGES[-1][1](spark, docs, tables_dir)
