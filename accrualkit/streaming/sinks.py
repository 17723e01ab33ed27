"""Sources and sinks shared by the streaming jobs.

Streams read Parquet files as they land in a folder, with the table's
declared schema.  Two kinds of output keep every job exactly-once across
stops and restarts without ever removing a file:

* row outputs (ingested rows, alerts) use Spark's Parquet file sink, whose
  commit log makes a replayed micro-batch invisible;
* aggregate outputs stream their changed groups (``update`` mode) into an
  append-only change log tagged with the micro-batch id; the current value
  of a group is its row from the highest batch id.  A replayed batch writes
  the same values under the same id, so reading is unaffected.

De-duplication uses Spark's streaming state (``dropDuplicates`` on the
transfer key, with no watermark, so a row is never dropped for being late);
the RocksDB state store keeps that state on local disk per partition and
checkpoints it to the shared folder, so it is not bounded by executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "_batch_id"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of ``folder`` (optionally only those matching ``file_glob``)
    read as a stream with a declared schema."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(folder)


def run_to_end(writer) -> None:
    """Start a query that processes everything available, then stops."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(str(err))


def append_rows(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Stream ``df`` into a Parquet folder through the exactly-once file sink."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode(
        "append"
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    run_to_end(w)


def update_log(df: DataFrame, path: str, checkpoint: str) -> None:
    """Stream an aggregation's changed groups into an append-only change log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    run_to_end(
        df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    )


def read_update_log(spark: SparkSession, path: str, key: list[str], schema: str | T.StructType) -> DataFrame:
    """Current value of every group of a change log (row of the highest batch id)."""
    from accrualkit.plans.tables_io import has_data

    if not has_data(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    w = Window.partitionBy(*key).orderBy(F.desc(BATCH_COLUMN))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", BATCH_COLUMN)
