"""Which rows a stream has applied already.

Each micro-batch drops the rows whose keys are in the ledger and adds the others to
it. So a copy adds nothing however late it comes, and a first arrival counts however
late it comes: no watermark drops a row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.streaming.commits import apply_once, newest_commit

PART = "part"
HASH_PARTS = 16


def hash_part(column: str) -> Callable[[], Column]:
    """One of 16 parts by the hash of a column."""
    return lambda: F.pmod(F.xxhash64(column), F.lit(HASH_PARTS)).cast("string")


@dataclass(frozen=True)
class Ledger:
    """Keys of all committed batches, under ``<state>/<name>``.

    ``keys`` names the key columns with their types. ``part`` gives the part that a row's
    key belongs to, and a batch reads only the parts it holds. Each batch adds a folder.
    Every ``merge_every`` folders of one size are stored again as one folder of the next
    size, so a batch opens fewer than ``merge_every`` folders of each size however long
    the stream has run. Merged folders stay: a reader may still be using them.
    """

    name: str
    keys: str
    part: Callable[[], Column]
    merge_every: int = 20

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.keys.split(", ")]

    def _folder(self, state: str, commits: int, upto: int) -> str:
        """The folder of that many commits, the last of which is the one before ``upto``."""
        return f"{state}/{self.name}/commits={commits}/upto={upto}"

    def folders(self, state: str, seq: int) -> list[str]:
        """The folders that together hold the commits before ``seq``, each commit once."""
        found, size = [], 1
        while seq:
            for _ in range(seq // size % self.merge_every):
                found.append(self._folder(state, size, seq))
                seq -= size
            size *= self.merge_every
        return found

    def _open(self, spark: SparkSession, state: str, folders: list[str]) -> DataFrame:
        schema = f"{self.keys}, commits bigint, upto bigint, {PART} string"
        stored = spark.read.schema(schema).option("basePath", f"{state}/{self.name}").parquet(*folders)
        return stored.select(*self.columns, PART)

    def add(self, rows: DataFrame, state: str, seq: int) -> None:
        """Store the keys of new rows as those of commit ``seq``; merge folders when due."""

        def write(keys: DataFrame, size: int) -> None:
            # Rebalanced, a part is one file unless it is large; else every task writes one for each part.
            keys.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(self._folder(state, size, seq + 1))

        write(rows.select(*self.columns, PART), 1)
        size = 1
        while (seq + 1) % (size * self.merge_every) == 0:
            smaller = [self._folder(state, size, seq + 1 - k * size) for k in range(self.merge_every)]
            size *= self.merge_every
            write(self._open(rows.sparkSession, state, smaller), size)

    def new_rows(self, batch: DataFrame, state: str, seq: int) -> DataFrame:
        """The rows whose keys no commit before ``seq`` holds, one per key, with their part."""
        rows = batch.dropDuplicates(self.columns).withColumn(PART, self.part())
        if seq == 0:
            return rows
        # One or two short rows per part in the batch.
        has_null = reduce(or_, (F.col(c).isNull() for c in self.columns))
        held = batch.select(self.part(), has_null).distinct().collect()
        parts = list({part for part, _ in held})
        applied = self._open(batch.sparkSession, state, self.folders(state, seq)).where(F.col(PART).isin(parts))
        # The shuffle that dropped copies serves a plain join too. A null-safe one deals all rows out again.
        same = Column.eqNullSafe if any(null for _, null in held) else Column.__eq__
        return rows.join(applied, [same(rows[c], applied[c]) for c in self.columns], "left_anti")

    def read(self, spark: SparkSession, state: str) -> DataFrame:
        """The keys of all committed batches."""
        newest = newest_commit(spark, state)
        if newest is None:
            return spark.createDataFrame([], self.keys)
        return self._open(spark, state, self.folders(state, newest["seq"] + 1)).drop(PART)


def apply_new(
    batch: DataFrame,
    batch_id: int,
    ledger: Ledger,
    state: str,
    store: Callable[[DataFrame, str, int], None],
) -> None:
    """Give ``store(rows, state, seq)`` the new rows of a micro-batch, and commit."""

    def store_new(rows: DataFrame, seq: int) -> None:
        new = ledger.new_rows(rows, state, seq).persist()
        try:
            ledger.add(new, state, seq)
            store(new.drop(PART), state, seq)
        finally:
            new.unpersist()

    apply_once(batch, batch_id, state, store_new)
