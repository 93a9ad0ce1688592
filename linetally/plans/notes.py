"""Jobs over free-text lines (the ``note_lines`` table): first fields, tokens,
word counts and vocabularies.

A line's place is ``(doc_name, line_no)``; re-delivered copies are removed by
place before tokens are counted. Token streams are exploded in the JVM and
counted with partial aggregation, so a very frequent token costs one row per
map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import extract_first_field, has_first_field, tokens
from linetally.operators.aggregate import count_by_key, distinct_keys, number_by_key
from linetally.operators.lines import physical_lines, tokenize
from linetally.operators.sketches import approx_distinct, heavy_hitters
from linetally.plans.reporting import publish_report
from linetally.plans.tables import NOTE_PLACE, note_lines
from linetally.plans.workspace import materialize, new_scratch


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical, non-null note lines ``(doc_name, line_no, line)``."""
    notes = note_lines(spark, tables_dir).where(F.col("line").isNotNull())
    return physical_lines(notes.select(*NOTE_PLACE, "line"), NOTE_PLACE)


# ---------------------------------------------------------------- row-level jobs


def lines_with_first_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines holding a space that is not their first character, unchanged."""
    notes = note_lines(spark, tables_dir).select(*NOTE_PLACE, "line")
    return physical_lines(notes.where(has_first_field("line")), NOTE_PLACE)


def first_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_name, line_no, field)``: the raw text before each line's first space."""
    notes = note_lines(spark, tables_dir)
    fields = notes.select(*NOTE_PLACE, extract_first_field("line").alias("field")).where(
        F.col("field").isNotNull()
    )
    return physical_lines(fields, NOTE_PLACE)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence ``(doc_name, line_no, pos, token)``, pos from 1."""
    return tokenize(_lines(spark, tables_dir), "line", keep=NOTE_PLACE, position="pos")


# ---------------------------------------------------------------- reports


def first_field_counts(lines: DataFrame) -> DataFrame:
    """``(key, cnt)``: lines per first space-delimited field."""
    fields = lines.select(extract_first_field("line").alias("key")).where(
        F.col("key").isNotNull()
    )
    return count_by_key(fields, "key")


def word_counts(lines: DataFrame) -> DataFrame:
    """``(key, cnt)``: occurrences per token."""
    return count_by_key(tokenize(lines, "line"), "token")


def distinct_tokens(lines: DataFrame) -> DataFrame:
    """``(key, 1)`` for each distinct token; copies need no removal here."""
    return distinct_keys(tokenize(lines, "line"), "token")


def first_field_report(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Lines per first field, written as a key-sorted report replacing earlier output."""
    notes = note_lines(spark, tables_dir)
    scratch = new_scratch(spark, "first_field_report")
    stored = publish_report(
        # copies are removed by place and field, so whole lines are not shuffled
        count_by_key(first_fields(spark, tables_dir).withColumnRenamed("field", "key"), "key"),
        output or f"{scratch}/report",
        scratch,
        inputs=(notes,),
    )
    return stored.orderBy("key")


def distinct_token_report(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Each distinct token with the value 1; refuses an existing output."""
    notes = note_lines(spark, tables_dir)
    scratch = new_scratch(spark, "distinct_token_report")
    stored = publish_report(
        distinct_tokens(notes.where(F.col("line").isNotNull())),
        output or f"{scratch}/report",
        scratch,
        inputs=(notes,),
        mode="errorifexists",
    )
    return stored.orderBy("key")


def word_count_report(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Occurrences per token, written as a key-sorted report replacing earlier output."""
    notes = note_lines(spark, tables_dir)
    scratch = new_scratch(spark, "word_count_report")
    stored = publish_report(
        word_counts(_lines(spark, tables_dir)),
        output or f"{scratch}/report",
        scratch,
        inputs=(notes,),
    )
    return stored.orderBy("key")


# ---------------------------------------------------------------- vocabularies


def token_stats(lines: DataFrame) -> DataFrame:
    """``(token, cnt, n_lines)``: occurrences and number of lines holding each token.

    Each line contributes one (token, 1, 0) entry per occurrence and one
    (token, 0, 1) entry per distinct token, so a single aggregation (with
    map-side partial sums) gives both numbers.
    """
    arr = tokens("line")
    entries = F.concat(
        F.transform(arr, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("ln"))),
        F.transform(
            F.array_distinct(arr),
            lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("ln")),
        ),
    )
    exploded = lines.select(F.explode(entries).alias("e"))
    return exploded.groupBy(F.col("e.token").alias("token")).agg(
        F.sum("e.occ").cast("bigint").alias("cnt"), F.sum("e.ln").cast("bigint").alias("n_lines")
    )


def token_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(token_id, token, cnt, n_lines)`` with dense ids in token byte order."""
    scratch = new_scratch(spark, "token_vocabulary")
    stats = token_stats(_lines(spark, tables_dir))
    return number_by_key(stats, "token", "token_id", f"{scratch}/ranged").select(
        "token_id", "token", "cnt", "n_lines"
    )


def word_count_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_name, token, cnt)``: token occurrences per document."""
    toks = tokenize(_lines(spark, tables_dir), "line", keep=("doc_name",))
    return toks.groupBy("doc_name", "token").agg(F.count(F.lit(1)).alias("cnt"))


def doc_key_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tokens that best set each document apart: ``(doc_name, rank, token, cnt, score)``.

    A token's score is its occurrences in the document times ``ln(N / d)``, where ``d``
    of all ``N`` documents hold it. Scores equal to 9 decimals rank by token bytes.
    Occurrences are counted per document first, so a frequent token costs one row per
    document in the join, which adaptive execution splits if it is skewed.
    """
    scratch = new_scratch(spark, "doc_key_terms")
    counts = materialize(word_count_per_doc(spark, tables_dir), f"{scratch}/counts")
    n_docs = counts.select("doc_name").distinct().count()
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("d"))
    scored = counts.join(spread, "token").withColumn(
        "score", F.col("cnt") * F.log(F.lit(float(n_docs)) / F.col("d"))
    )
    best_first = Window.partitionBy("doc_name").orderBy(F.round("score", 9).desc(), "token")
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("doc_name", "rank", "token", "cnt", "score")
    )


def token_collocations(spark: SparkSession, tables_dir: str, min_score: float = 10.83) -> DataFrame:
    """Pairs of tokens that follow each other more often than chance explains:
    ``(first_token, second_token, cnt, score)``.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table: the pairs with or
    without this first and this second token. Chance alone reaches 10.83 in one of 1,000
    cases. Pairs are counted once; the counts of their first and second tokens are sums
    over them.
    """
    arr = tokens("line")
    n_pairs = F.greatest(F.size(arr) - 1, F.lit(0))
    neighbours = F.arrays_zip(
        F.slice(arr, 1, n_pairs).alias("first_token"), F.slice(arr, 2, n_pairs).alias("second_token")
    )
    pairs = materialize(
        _lines(spark, tables_dir)
        .select(F.inline(neighbours))
        .toDF("first_token", "second_token")
        .groupBy("first_token", "second_token")
        .agg(F.count(F.lit(1)).alias("cnt")),
        f"{new_scratch(spark, 'token_collocations')}/pairs",
    )
    n = float(pairs.agg(F.sum("cnt")).first()[0] or 0)
    firsts = pairs.groupBy("first_token").agg(F.sum("cnt").cast("double").alias("row"))
    seconds = pairs.groupBy("second_token").agg(F.sum("cnt").cast("double").alias("column"))

    def cell(observed, row, column):
        """One cell's share of the score; an empty one has none."""
        return F.when(observed > 0, observed * F.log(observed / (row * column / n))).otherwise(0.0)

    both, row, column = F.col("cnt").cast("double"), F.col("row"), F.col("column")
    score = 2 * (
        cell(both, row, column)
        + cell(row - both, row, n - column)
        + cell(column - both, n - row, column)
        + cell(n - row - column + both, n - row, n - column)
    )
    return (
        pairs.join(firsts, "first_token")
        .join(seconds, "second_token")
        .where(both * n > row * column)
        .select("first_token", "second_token", "cnt", score.alias("score"))
        .where(F.col("score") >= min_score)
    )


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n_tokens``: a HyperLogLog estimate of the number of distinct tokens."""
    notes = note_lines(spark, tables_dir).where(F.col("line").isNotNull())
    return tokenize(notes, "line").agg(approx_distinct("token").alias("n_tokens"))


def approx_top_tokens(
    spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Heavy-hitter tokens: those holding at least ``support`` of all occurrences.

    A frequent-items sketch proposes at most ``1/(support - error)`` candidates; a
    second pass counts those exactly, so the returned ``cnt`` values are exact.
    """
    scratch = new_scratch(spark, "approx_top_tokens")
    toks = tokenize(_lines(spark, tables_dir), "line")
    found = heavy_hitters(toks, "token", support, error, f"{scratch}/summary")
    return found.select(F.col("item").alias("key"), "cnt")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the table ``note_lines`` that state what the jobs
# above return; the tests compare each job with its statement.

PHYSICAL_NOTE_LINES_SQL = (
    "SELECT DISTINCT doc_name, line_no, line FROM note_lines WHERE line IS NOT NULL"
)
TOKEN_OCCURRENCES_SQL = f"""
SELECT doc_name, line_no, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS token
FROM ({PHYSICAL_NOTE_LINES_SQL})
"""
LINES_WITH_FIRST_FIELD_SQL = (
    f"SELECT doc_name, line_no, line FROM ({PHYSICAL_NOTE_LINES_SQL}) WHERE strpos(line, ' ') > 1"
)
FIRST_FIELDS_SQL = f"""
SELECT doc_name, line_no, split_part(line, ' ', 1) AS field
FROM ({PHYSICAL_NOTE_LINES_SQL}) WHERE strpos(line, ' ') > 1
"""
TOKENIZED_LINES_SQL = f"""
SELECT doc_name, line_no, pos::INTEGER AS pos, toks[pos] AS token FROM (
  SELECT doc_name, line_no, toks, generate_subscripts(toks, 1) AS pos FROM (
    SELECT doc_name, line_no, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks
    FROM ({PHYSICAL_NOTE_LINES_SQL})))
"""
FIRST_FIELD_COUNTS_SQL = (
    f"SELECT field AS key, count(*)::BIGINT AS cnt FROM ({FIRST_FIELDS_SQL}) GROUP BY ALL"
)
WORD_COUNTS_SQL = (
    f"SELECT token AS key, count(*)::BIGINT AS cnt FROM ({TOKEN_OCCURRENCES_SQL}) GROUP BY ALL"
)
DISTINCT_TOKENS_SQL = f"SELECT DISTINCT token AS key, 1::BIGINT AS cnt FROM ({TOKEN_OCCURRENCES_SQL})"
TOKEN_VOCABULARY_SQL = f"""
SELECT (row_number() OVER (ORDER BY encode(token)) - 1)::BIGINT AS token_id, token,
       count(*)::BIGINT AS cnt, count(DISTINCT (doc_name, line_no))::BIGINT AS n_lines
FROM ({TOKEN_OCCURRENCES_SQL}) GROUP BY token
"""
WORD_COUNT_PER_DOC_SQL = (
    f"SELECT doc_name, token, count(*)::BIGINT AS cnt FROM ({TOKEN_OCCURRENCES_SQL}) GROUP BY ALL"
)
DOC_KEY_TERMS_SQL = f"""
WITH counts AS ({WORD_COUNT_PER_DOC_SQL}),
spread AS (SELECT token, count(*) AS d FROM counts GROUP BY token),
scored AS (
    SELECT doc_name, token, cnt,
           cnt * ln((SELECT count(DISTINCT doc_name) FROM counts)::DOUBLE / d) AS score
    FROM counts JOIN spread USING (token)
)
SELECT doc_name, rank::INTEGER AS rank, token, cnt, score FROM (
    SELECT *, row_number() OVER (
        PARTITION BY doc_name ORDER BY round(score, 9) DESC, encode(token)
    ) AS rank FROM scored
) WHERE rank <= 10
"""
TOKEN_COLLOCATIONS_SQL = f"""
WITH tokens AS (
    SELECT regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t
    FROM (SELECT DISTINCT doc_name, line_no, line FROM note_lines) WHERE line IS NOT NULL
),
pairs AS (
    SELECT first_token, second_token, count(*)::DOUBLE AS k FROM (
        SELECT unnest(t[:-2]) AS first_token, unnest(t[2:]) AS second_token FROM tokens WHERE len(t) > 1)
    GROUP BY ALL
),
cells AS (
    SELECT *, sum(k) OVER (PARTITION BY first_token) AS r, sum(k) OVER (PARTITION BY second_token) AS c,
           sum(k) OVER () AS n
    FROM pairs
),
scored AS (
    SELECT first_token, second_token, k, r * c / n AS e, 2 * (
        k * ln(k / (r * c / n))
        + CASE WHEN r > k THEN (r - k) * ln((r - k) / (r * (n - c) / n)) ELSE 0 END
        + CASE WHEN c > k THEN (c - k) * ln((c - k) / ((n - r) * c / n)) ELSE 0 END
        + CASE WHEN n - r - c + k > 0 THEN (n - r - c + k) * ln((n - r - c + k) / ((n - r) * (n - c) / n)) ELSE 0 END
    ) AS score
    FROM cells
)
SELECT first_token, second_token, k::BIGINT AS cnt, score FROM scored WHERE k > e AND score >= 10.83
"""
