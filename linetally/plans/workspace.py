"""Where jobs put intermediate tables and report outputs of their own.

Intermediate results are written under the session's checkpoint folder
(``spark.checkpoint.dir``, or ``SparkContext.setCheckpointDir``), which a
cluster points at shared storage. Each run gets a fresh folder, so reruns
never collide and a lost executor only re-runs its own tasks: a written table
cuts the lineage that a retry would otherwise recompute.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SCRATCH_FOLDER = "linetally"


class MissingScratchError(RuntimeError):
    """The session names no shared checkpoint folder."""


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set ``spark.checkpoint.dir`` to shared storage."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise MissingScratchError(
            "no checkpoint folder: set spark.checkpoint.dir to shared storage"
        )
    return root.rstrip("/")


def new_scratch(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of the job ``name``."""
    return f"{scratch_root(spark)}/{SCRATCH_FOLDER}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Later actions read the stored rows instead of recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
