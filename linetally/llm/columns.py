"""Arrow stages that change or add some columns of a table and pass on the others."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

from linetally.llm.textbytes import text_blocks
from linetally.plans.workspace import materialize, new_scratch


def with_text_results(
    docs: DataFrame, results: str, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]]
) -> DataFrame:
    """``docs`` with the columns of ``results`` (a DDL schema), computed block by block.

    A result replaces a column of the same name, in upper or lower case, as in
    ``withColumn``; all other columns pass through. ``compute`` gets blocks of whole
    texts of bounded size.
    """
    added = _parse_datatype_string(results)
    replaced = {name.lower() for name in added.names}
    kept = [field for field in docs.schema if field.name.lower() not in replaced]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = compute(block)
            yield pa.RecordBatch.from_arrays(
                [block[name] for name in names] + [found[name] for name in added.names],
                names + added.names,
            )

    return docs.mapInArrow(run, StructType(kept + list(added)))


def with_results_of_passes(
    docs: DataFrame, results: str, passes: Iterable[Callable[[pa.RecordBatch], dict[str, pa.Array]]]
) -> DataFrame:
    """Like ``with_text_results``, for results that one pass after the other adds to.

    Each pass may hold a large piece of shared data, so the table is stored before the
    next one starts and no task holds two pieces. From the second pass on, the blocks
    have the results so far as columns.
    """
    folder = new_scratch(docs.sparkSession, "passes")
    for k, compute in enumerate(passes):
        docs = with_text_results(materialize(docs, f"{folder}/{k}") if k else docs, results, compute)
    return docs
