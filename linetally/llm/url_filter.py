"""Allow or block decisions for URLs: rules first, then boosted trees on lexical features.

All steps are DataFrame functions and Spark's own gradient-boosted trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.plans.workspace import materialize, new_scratch

#: labelled URLs that the trees are fitted on, at most
TRAINING_URLS = 20_000
TREES, DEPTH = 10, 4

FEATURES = (
    "url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_ratio",
    "entropy", "parameters", "hyphens", "has_fragment", "suffix_block_share", "suffix_urls",
)

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(urls: DataFrame) -> DataFrame:
    """``urls(url)`` with ``host`` (A-Z in lower case) and ``path``; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, A_TO_Z, A_TO_Z.lower()), "path": path})


def match_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``urls(host, path)`` with the longest ``rule`` that fits and its ``rule_verdict``.

    ``rules`` maps ``host/path`` to a verdict. A rule fits its host and all
    subdomains where the path starts with the rule's. Of equally long rules the
    later one in byte order wins. The list is part of the plan, so keep it short.
    """

    def match(rule: str, verdict: str) -> Column:
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith(
            "path", F.lit(slash + path)
        )
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        return F.when(fits, found)

    matches = [match(rule, verdict) for rule, verdict in rules.items()]
    best = F.array_max(F.array_compact(F.array(*matches)))
    return urls.withColumns({"rule": best["rule"], "rule_verdict": best["verdict"]})


def _count_of(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.when(size > 0, F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))).otherwise(
        0.0
    )


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls(url, host, path)`` with the features that need no other rows, and ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    suffix = F.substring_index("host", ".", -2)
    size = F.greatest(F.length(url), F.lit(1))
    return urls.select(
        "*",
        suffix.alias("suffix"),
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        (_count_of(F.col("host"), r"\.") + 1).cast("double").alias("host_labels"),
        _count_of(F.col("path"), "/").cast("double").alias("path_depth"),
        (_count_of(url, "[0-9]") / size).alias("digit_ratio"),
        _entropy(F.col("url_text")).alias("entropy"),
        F.when(F.contains(url, F.lit("?")), _count_of(url, "&") + 1).otherwise(0).cast("double").alias("parameters"),
        _count_of(F.col("host"), "-").cast("double").alias("hyphens"),
        F.contains(url, F.lit("#")).cast("double").alias("has_fragment"),
    )


def suffix_statistics(judged: DataFrame) -> DataFrame:
    """How far each suffix of ``judged(host, rule, rule_verdict)`` is blocked, and its size.

    All URLs count, those without a rule as half blocked. There is a row for each
    ``suffix`` and ``rule`` (empty for none), in which that rule's own URLs count as
    undecided too: their label is what the trees learn from the row. The size is an
    order of magnitude, since an exact number would name the suffix.
    """
    rule = F.coalesce("rule", F.lit("")).alias("rule")
    vote = F.when(F.col("rule_verdict") == "block", 0.5).when(F.col("rule") != "", -0.5).otherwise(0.0)
    groups = judged.select(F.substring_index("host", ".", -2).alias("suffix"), rule, "rule_verdict")
    counted = groups.groupBy("suffix", "rule", "rule_verdict").agg(F.count("*").alias("n"))
    suffix = Window.partitionBy("suffix")
    urls, votes = F.sum("n").over(suffix), F.sum(vote * F.col("n")).over(suffix)
    return counted.select(
        "suffix",
        "rule",
        (0.5 + (votes - vote * F.col("n")) / (urls + 2)).alias("suffix_block_share"),
        F.floor(F.log10(urls)).cast("double").alias("suffix_urls"),
    )


def judge_urls(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, block_score)`` for each row of ``urls(page_id, url)``.

    The verdict is the one of the longest fitting rule. For other URLs boosted trees
    decide, which learned from the URLs that rules decide; ``block_score`` is their
    probability of a block, null for ruled URLs. If the ruled URLs hold only one
    verdict, all others are allowed. Null URLs and those without ``://`` have an
    empty host and path and are judged like the others. Other columns are ignored.
    """
    spark = urls.sparkSession
    judged = match_rules(url_parts(urls.select("page_id", "url")), rules)
    ruled = judged.where("rule IS NOT NULL").withColumn("label", (F.col("rule_verdict") == "block").cast("double"))
    scratch = new_scratch(spark, "url-filter")
    suffixes = materialize(suffix_statistics(judged), f"{scratch}/suffixes")

    def featured(rows: DataFrame) -> DataFrame:
        texted = rows.withColumns({"url_text": F.coalesce("url", F.lit("")), "rule": F.coalesce("rule", F.lit(""))})
        return lexical_features(texted).join(suffixes, ["suffix", "rule"])

    sample = materialize(
        featured(ruled.orderBy(F.xxhash64("url", "page_id"), "page_id").limit(TRAINING_URLS)).select("label", *FEATURES),
        f"{scratch}/sample",
    )
    others = judged.where("rule IS NULL")
    if sample.select("label").distinct().count() == 2:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, featuresCol="features", labelCol="label")
        model = trees.fit(assembler.transform(sample))
        scored = model.transform(assembler.transform(featured(others))).withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    else:
        scored = others.withColumn("block_score", F.lit(0.0))
    by_trees = scored.select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.when(F.col("block_score") >= 0.5, "block").otherwise("allow").alias("verdict"), "block_score"
    )
    by_rules = judged.where("rule IS NOT NULL").select(
        "page_id", "host", "path", "rule", F.col("rule_verdict").alias("verdict"), F.lit(None).cast("double").alias("block_score")
    )
    return by_rules.unionByName(by_trees)
