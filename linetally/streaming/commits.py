"""Stored results of a stream, one numbered commit per micro-batch.

``apply_once`` gives each micro-batch the number after the newest commit, lets
the caller write that batch's rows into folders of that number, and records
the commit last. Readers use committed numbers only.

The record also names the streaming query and its batch, so a batch that Spark
replays after a failure is recognised and skipped. The numbers do not come
from Spark's checkpoint: a stream that starts again with a new checkpoint goes
on after the newest commit. An attempt that failed before its commit leaves
folders of a number that the next attempt takes again and overwrites.

One stream at a time may write to a state folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SEQ = "seq"
COMMIT_SCHEMA = "query string, batch bigint"
# Sums are stored whole with every 20th commit. State folders rely on this number.
SUMS_EVERY = 20


def _is_committed(spark: SparkSession, state: str, seq: int) -> bool:
    """Whether the commit ``seq`` was written to its end; this opens no file."""
    try:
        return bool(spark.read.schema(COMMIT_SCHEMA).parquet(f"{state}/commits/{SEQ}={seq}").inputFiles())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def newest_commit(spark: SparkSession, state: str) -> Row | None:
    """The newest commit ``(query, batch, seq)`` under ``state``, if there is one.

    Commits are numbered without gaps, so doubling and then halving the distance finds
    the newest among a million by looking at about forty of them.
    """
    if not _is_committed(spark, state, 0):
        return None
    newest, missing = 0, 1
    while _is_committed(spark, state, missing):
        newest, missing = missing, 2 * missing
    while missing - newest > 1:
        middle = (newest + missing) // 2
        if _is_committed(spark, state, middle):
            newest = middle
        else:
            missing = middle
    commit = spark.read.schema(COMMIT_SCHEMA).parquet(f"{state}/commits/{SEQ}={newest}").first()
    return Row(query=commit["query"], batch=commit["batch"], seq=newest)


def apply_once(
    batch: DataFrame, batch_id: int, state: str, store: Callable[[DataFrame, int], None]
) -> None:
    """Let ``store(batch, seq)`` write one micro-batch, then commit it."""
    spark = batch.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    newest = newest_commit(spark, state)
    if newest is not None and (newest["query"], newest["batch"]) == (query, batch_id):
        return
    seq = 0 if newest is None else newest[SEQ] + 1
    store(batch, seq)
    spark.createDataFrame([(query, batch_id)], COMMIT_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{state}/commits/{SEQ}={seq}")


@dataclass(frozen=True)
class AppendedRows:
    """Rows that each batch adds to, under ``<state>/<name>``."""

    name: str
    schema: str

    def add(self, rows: DataFrame, state: str, seq: int) -> None:
        rows.write.mode("overwrite").parquet(f"{state}/{self.name}/{SEQ}={seq}")

    def read(self, spark: SparkSession, state: str) -> DataFrame:
        """All committed rows."""
        newest = newest_commit(spark, state)
        if newest is None:
            return spark.createDataFrame([], self.schema)
        stored = spark.read.schema(f"{self.schema}, {SEQ} bigint").parquet(f"{state}/{self.name}")
        return stored.where(F.col(SEQ) <= newest[SEQ]).drop(SEQ)


@dataclass(frozen=True)
class SummedCounts:
    """Counts per key: each batch's additions, and now and then their sums.

    A read takes the newest sums and the additions after them, at most
    ``SUMS_EVERY`` folders, each by its name.
    """

    name: str
    keys: Sequence[str]
    count: str
    schema: str

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum(self.count).alias(self.count))

    def _upto(self, spark: SparkSession, state: str, seq: int) -> DataFrame:
        """The sums of the commits up to ``seq``, from the newest stored sums before it."""
        summed = seq // SUMS_EVERY * SUMS_EVERY
        folders = [f"{state}/{self.name}/{SEQ}={n}" for n in range(summed, seq + 1)]
        if summed:
            folders.append(f"{state}/{self.name}_sums/{SEQ}={summed - 1}")
        return self._sum(spark.read.schema(self.schema).parquet(*folders))

    def add(self, rows: DataFrame, state: str, seq: int) -> None:
        rows.write.mode("overwrite").parquet(f"{state}/{self.name}/{SEQ}={seq}")
        if (seq + 1) % SUMS_EVERY == 0:
            self._upto(rows.sparkSession, state, seq).write.mode("overwrite").parquet(
                f"{state}/{self.name}_sums/{SEQ}={seq}"
            )

    def read(self, spark: SparkSession, state: str) -> DataFrame:
        """The committed counts."""
        newest = newest_commit(spark, state)
        if newest is None:
            return spark.createDataFrame([], self.schema)
        return self._upto(spark, state, newest[SEQ])
