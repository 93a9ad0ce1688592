"""Load landed log files end to end, each file once.

Every load gets a number and folders of its own below the store:

``lines/load=N/log_date=D``   the well-formed lines, typed
``rejected/load=N``           the other lines, with their file and line number
``hits/log_date=D``           hits per URI of each request date, over all loads
``audit/load=N``              a row for each file of the load

The audit is written last and makes a load count. A load that stopped before leaves
folders without an audit; the next run takes the same number and replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.decode import is_visible_path
from linetally.operators.parse import with_access_fields
from linetally.plans.tables import landed_files
from linetally.plans.workspace import materialize, new_scratch
from linetally.sources.file_table import file_lines
from linetally.sources.guard import check_output_for
from linetally.sources.paths import path_exists

AUDIT_SCHEMA = (
    "path string, lines bigint, loaded bigint, rejected bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz, load int"
)
LINES_SCHEMA = (
    "path string, line_no bigint, event_time timestamp_ntz, user_id string, uri string, load int, log_date date"
)
REJECTED_SCHEMA = "path string, line_no bigint, line string, load int"
HITS_SCHEMA = "uri string, hits bigint, log_date date"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the folder holds, or no rows before the first load."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def load_audit(spark: SparkSession, store: str) -> DataFrame:
    """One row for each loaded file, with the number of its load."""
    return _stored(spark, f"{store}/audit", AUDIT_SCHEMA)


def _committed(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    loads = load_audit(spark, store).agg(F.max("load")).first()[0]
    return _stored(spark, f"{store}/{name}", schema).where(F.col("load") <= (-1 if loads is None else loads))


def loaded_lines(spark: SparkSession, store: str) -> DataFrame:
    """The well-formed lines of all finished loads."""
    return _committed(spark, store, "lines", LINES_SCHEMA)


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines that all finished loads set aside."""
    return _committed(spark, store, "rejected", REJECTED_SCHEMA)


def loaded_uri_hits(spark: SparkSession, store: str) -> DataFrame:
    """``(uri, hits, log_date)``: the daily reports, as of the newest load."""
    return _stored(spark, f"{store}/hits", HITS_SCHEMA)


def load_log_files(files: DataFrame, store: str) -> DataFrame:
    """Load the files of ``files(path, content)`` that ``store`` doesn't hold yet.

    A file is known by its path, so a changed file must come under a new one. Returns the
    audit of all files loaded so far:
    ``(path, lines, loaded, rejected, first_time, last_time)``. One load runs at a time.
    """
    spark = files.sparkSession
    check_output_for(store, files)
    audit = load_audit(spark, store)
    new = files.where(is_visible_path("path")).join(audit, "path", "left_anti")
    if not new.select("path").isEmpty():
        newest = audit.agg(F.max("load")).first()[0]
        _load(new, store, 0 if newest is None else newest + 1)
    return load_audit(spark, store).drop("load")


def _load(files: DataFrame, store: str, load: int) -> None:
    spark = files.sparkSession
    scratch = new_scratch(spark, "log_load")
    lines = with_access_fields(file_lines(files, line_no="line_no"))
    # files are decoded and parsed once; the text is kept of rejected lines only
    parsed = materialize(
        lines.withColumn("line", F.when(~F.col("well_formed"), F.col("line"))), f"{scratch}/parsed"
    )
    good = parsed.where("well_formed").select(
        "path", "line_no", "event_time", "user_id", "uri", F.to_date("event_time").alias("log_date")
    )
    by_date = good.hint("rebalance", "log_date")
    by_date.write.mode("overwrite").partitionBy("log_date").parquet(f"{store}/lines/load={load}")
    parsed.where("NOT well_formed").select("path", "line_no", "line").write.mode("overwrite").parquet(
        f"{store}/rejected/load={load}"
    )

    # only dates with new lines change; their hits are counted again over all loads, this one included
    dates = [row["log_date"] for row in good.select("log_date").distinct().collect()]
    stored = _stored(spark, f"{store}/lines", LINES_SCHEMA)
    hits = (
        stored.where((F.col("load") <= load) & F.col("log_date").isin(dates))
        .groupBy("log_date", "uri")
        .agg(F.count(F.lit(1)).alias("hits"))
        .hint("rebalance", "log_date")
        .sortWithinPartitions("log_date", "uri")
    )
    if dates:
        hits.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(
            f"{store}/hits"
        )

    found = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("well_formed").alias("loaded"),
        F.count_if(~F.col("well_formed")).alias("rejected"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    files.select("path").join(found, "path", "left").fillna(0, ["lines", "loaded", "rejected"]).write.mode(
        "overwrite"
    ).parquet(f"{store}/audit/load={load}")


def log_load(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load all landed files and return the audit row of each."""
    return load_log_files(landed_files(spark, tables_dir), store or f"{new_scratch(spark, 'log_load')}/store")
