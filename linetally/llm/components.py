"""Connected components of a link table, by smallest-label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.plans.workspace import materialize, new_scratch


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Each pass gives an id the smallest label among its neighbours and then that
    label's own label, so long chains halve and stars finish at once. Labels are
    written to the shared scratch folder after each pass; nothing is collected.
    """
    spark = links.sparkSession
    scratch = new_scratch(spark, "components")
    both = materialize(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a <> b").distinct(),
        f"{scratch}/links",
    )
    labels = materialize(
        both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")),
        f"{scratch}/labels-0",
    )
    step = 0
    while True:
        step += 1
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        nearer = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("label")
        )
        target = labels.select(F.col("id").alias("label"), F.col("component").alias("beyond"))
        found = materialize(
            nearer.join(target, "label", "left").select(
                "id", "before", F.least("label", F.coalesce("beyond", "label")).alias("component")
            ),
            f"{scratch}/labels-{step}",
        )
        labels = found.select("id", "component")
        if found.where("before <> component").isEmpty():
            return labels
