"""Full names of paths, as Spark's file readers and writers see them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme, host and folder that the session fills in."""
    given = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = given.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(given).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    try:
        spark.read.schema("value string").text(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def input_roots(df: DataFrame) -> list[str]:
    """The files and folders that ``df`` was told to read, patterns expanded."""
    roots = []
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            paths = relation.location().rootPaths()
            roots.extend(paths.apply(k).toString() for k in range(paths.size()))
    return roots
