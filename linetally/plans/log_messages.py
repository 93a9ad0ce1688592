"""Message patterns among the log lines that aren't access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import trim_line
from linetally.operators.lines import physical_lines
from linetally.operators.parse import with_access_fields
from linetally.plans.access_logs import PARSED_LOG_LINES_SQL
from linetally.plans.tables import LOG_PLACE, log_lines
from linetally.plans.workspace import materialize, new_scratch

WORD = "[A-Za-z0-9]+"


def line_templates(spark: SparkSession, tables_dir: str, min_percent: int = 1) -> DataFrame:
    """Patterns of the lines that don't fit the access-log format: ``(template, cnt)``.

    A word without digits stays in its line's template if at least ``min_percent`` of
    these lines have it at the same position; every other word becomes ``*``. Lines are
    trimmed, and what stands between words stays. Null lines are left out.

    Few words can be that frequent, at most ``100 / min_percent`` for each position, so
    they are put into the expression that rewrites the lines, and no line is shuffled
    word by word.
    """
    scratch = new_scratch(spark, "line_templates")
    logs = with_access_fields(log_lines(spark, tables_dir).select(*LOG_PLACE, "line"))
    others = logs.where(~F.col("well_formed") & F.col("line").isNotNull())
    texts = materialize(
        physical_lines(others.select(*LOG_PLACE, trim_line("line").alias("text")), LOG_PLACE)
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("cnt")),
        f"{scratch}/texts",
    )
    total = texts.agg(F.sum("cnt")).first()[0] or 0
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    frequent = (
        texts.select("cnt", F.posexplode(words).alias("place", "word"))
        .where(~F.col("word").rlike("[0-9]"))
        .groupBy("place", "word")
        .agg(F.sum("cnt").alias("n"))
        .where(F.col("n") * 100 >= total * min_percent)
        .select(F.concat_ws(" ", "place", "word"))
    )
    kept = F.lit([row[0] for row in frequent.collect()]).cast("array<string>")
    shown = F.transform(
        words,
        lambda word, place: F.when(F.array_contains(kept, F.concat_ws(" ", place, word)), word).otherwise("*"),
    )
    # one gap more than words: before the first, between them and after the last
    gaps = F.split("text", WORD, -1)
    parts = F.zip_with(gaps, shown, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    return texts.groupBy(F.array_join(parts, "").alias("template")).agg(F.sum("cnt").alias("cnt"))


# The same result as a DuckDB statement over ``api_log_lines``.
LINE_TEMPLATES_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS id, t, regexp_extract_all(t, '{WORD}') AS words,
           string_split_regex(t, '{WORD}') AS gaps
    FROM ({PARSED_LOG_LINES_SQL}) WHERE NOT well_formed
),
placed AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
frequent AS (
    SELECT place, word FROM placed WHERE NOT regexp_matches(word, '[0-9]')
    GROUP BY ALL HAVING count(*) * 100 >= (SELECT count(*) FROM texts)
),
shown AS (
    SELECT id, list(CASE WHEN f.word IS NULL THEN '*' ELSE f.word END ORDER BY place) AS words
    FROM placed p LEFT JOIN frequent f USING (place, word) GROUP BY id
)
SELECT CASE WHEN s.id IS NULL THEN t ELSE array_to_string(list_transform(
           gaps, lambda gap, k: gap || coalesce(s.words[k], '')), '') END AS template,
       count(*)::BIGINT AS cnt
FROM texts LEFT JOIN shown s USING (id) GROUP BY ALL
"""
