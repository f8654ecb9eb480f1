"""Stream sources and the snapshot sink used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from cartlens.sources.current_table import SnapshotTable


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file.

    The file stream source watches a folder or a glob; a bare file path is taken
    as a folder, so a single landed file is read through a one-file glob.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files landing under ``path`` (a folder or glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def line_stream(spark: SparkSession, prior_path: str, train_path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Both line tables as one stream, with ``source`` naming the table of each row."""
    prior = read_parquet_stream(spark, prior_path, schema, max_files_per_trigger)
    train = read_parquet_stream(spark, train_path, schema, max_files_per_trigger)
    return (prior.withColumn("source", F.lit("prior"))
            .unionByName(train.withColumn("source", F.lit("train"))))


def snapshot_writer(table: SnapshotTable,
                    finish: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function committing each complete-mode result as a snapshot.

    ``finish`` turns the micro-batch's full aggregate into the published table
    (for example a second aggregation or a top-k).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(finish(batch) if finish else batch)
    return write


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream, with its state in RocksDB, until it has drained its input."""
    spark = SparkSession.active()
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings it starts with
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
