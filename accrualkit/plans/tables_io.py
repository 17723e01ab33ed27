"""Writing and reading the job tables in a shared folder.

Tables are Parquet folders.  Jobs only ever add files: an upsert appends the
new version of its rows tagged with a load sequence number, and readers
resolve each key to its newest version (merge on read).  Nothing a job did
not write in the same run is ever removed, and a rerun that repeats a
committed load adds rows that resolve to the same result.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOAD_COLUMN = "_load_seq"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds any committed Parquet file.

    Files of unfinished writes lie in folders that start with an underscore.  No
    marker file is needed, as clusters can be set up to write none.
    """
    if not path_exists(spark, path):
        return False
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    while files.hasNext():
        found = files.next().getPath().toString()
        if found.endswith(".parquet") and "/_temporary/" not in found:
            return True
    return False


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def load_sequence() -> int:
    """A load sequence number that grows with wall-clock time."""
    return time.time_ns()


def distinct_together(rows: DataFrame, *key: str) -> DataFrame:
    """Distinct rows, with those of close ``key`` values in the same partition.

    Rows that are equal have equal keys, so one shuffle by ranges of the key
    serves both the removal of repeated rows and the layout of the files.
    """
    return rows.repartitionByRange(*key).distinct()


def newest_version(df: DataFrame, key: list[str], order: str = LOAD_COLUMN) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value; drop ``order``.

    Rows repeated within one version are identical, so any of them is kept.
    """
    w = Window.partitionBy(*key).orderBy(F.desc(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", order)
