"""The text-preparation operations as jobs over a folder of Parquet tables.

Each job takes the session and the folder that holds ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings``, and returns one row per document, page or
piece, or for each pair that its description names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.decontamination import find_benchmark_words
from linetally.llm.exact_duplicates import exact_duplicates
from linetally.llm.language_id import identify_language, train_language_models
from linetally.llm.lexical_search import ranked_search
from linetally.llm.line_dedup import drop_shared_lines
from linetally.llm.near_duplicates import near_duplicates
from linetally.llm.packing import cut_pieces, pack_pieces
from linetally.llm.quality_rules import judge_quality
from linetally.llm.repeated_passages import remove_repeated_passages
from linetally.llm.toxicity import score_toxicity, train_toxicity
from linetally.llm.url_filter import judge_urls
from linetally.llm.warc import capture_index, write_archives
from linetally.llm.whitening import whiten
from linetally.plans.workspace import materialize, new_scratch

TOKENIZER = "word_bpe_49k.json"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """An even split of the documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer definition in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents with a shingle similarity of 0.75 or more, and which one stays."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the captures read back from them."""
    folder = f"{new_scratch(spark, 'archives')}/warc"
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return capture_index(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "time"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from the fit."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    model = train_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by its lexical features."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    pieces = cut_pieces(_table(spark, tables_dir, "documents"), tokenizer_file(), tokens=False)
    return pack_pieces(materialize(pieces, f"{new_scratch(spark, 'packing')}/pieces"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when passages of 50 bytes stay in the first one only."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in windows of ten words of a benchmark item."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    names = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    return find_benchmark_words(docs, _table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from the counts."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    model, limit = train_language_models(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model, limit).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when lines in three or more stay in the last one only."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along each of the 32 strongest components, in units of its deviation."""
    vectors = whiten(_table(spark, tables_dir, "embeddings"))
    return vectors.select("*", F.posexplode("whitened").alias("place", "along")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("along").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of equal text, white space aside, and which one of them stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
