"""Persistent result tables kept as numbered snapshots, and the current-orders table.

Each commit writes a complete new snapshot (``v<N>``) and then appends ``N`` to a
small commit log; readers use the highest committed snapshot, so a write that
dies midway leaves the table as it was. Rewriting a commit after a failure only
adds an identical snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators.orders import current_orders
from cartlens.sources.tables import ORDERS


def _ddl_schema(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


def _highest(spark: SparkSession, path: str, column: str) -> int | None:
    """The greatest number in a small JSON log; None if it was never written."""
    try:
        return spark.read.schema(f"{column} bigint").json(path).agg(F.max(column)).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def _log(self) -> str:
        return f"{self.path}/_commits"

    def version(self) -> int:
        """The highest committed snapshot number, 0 for a table never written."""
        return _highest(self.spark, self._log, "version") or 0

    def read(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v{v}")

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the table's new content; returns the new snapshot number."""
        new = self.version() + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v{new}")
        self.spark.createDataFrame([(new,)], "version bigint").coalesce(1) \
            .write.mode("append").json(self._log)
        return new


class CurrentOrdersTable(SnapshotTable):
    """One row per order: its latest load. Merges are commutative and idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ORDERS)

    def merge(self, updates: DataFrame) -> int:
        """Merge landed order rows; older loads never replace newer ones.

        Only orders named in ``updates`` are re-resolved: their ids split the current snapshot into
        untouched rows, which stream through unchanged, and touched rows, which are
        resolved together with the new loads.
        """
        base = self.read()
        updates = updates.select(*base.columns)
        keys = updates.select("order_id").distinct()
        untouched = base.join(keys, "order_id", "left_anti")
        touched = base.join(keys, "order_id", "left_semi")
        resolved = current_orders(touched.unionByName(updates), clean_set=True)
        return self.commit(untouched.unionByName(resolved.select(*base.columns)))

    def merge_log(self, log: UpdateLog) -> None:
        """Merge the batches of a log that were not merged before, all at once.

        They are marked as merged after the table is written. A stop in between merges
        them again, which changes nothing.
        """
        done = _highest(self.spark, f"{log.path}/_merged", "batch_id")
        pending = log.read_all().where(F.col("batch_id") > F.lit(-1 if done is None else done))
        last = pending.agg(F.max("batch_id")).first()[0]
        if last is not None:
            self.merge(pending.drop("batch_id"))
            self.spark.createDataFrame([(last,)], "batch_id bigint").coalesce(1).write.mode("append").json(f"{log.path}/_merged")


class UpdateLog:
    """A keyed table kept as a log of per-batch updates, resolved when read.

    Each batch writes only the rows whose keys changed, into its own folder
    ``batch_id=<N>``; writing a batch again replaces that folder, so replays are
    idempotent. Reading keeps, per key, the row of the highest batch. The cost of a
    batch is proportional to the keys it changed, not to the size of the table.
    ``compact`` resolves what is logged so far, so that later reads start from there.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, T.StructType) else _ddl_schema(spark, schema)

    def write(self, updates: DataFrame, batch_id: int) -> None:
        updates.select(*self.schema.fieldNames()).write.mode("overwrite") \
            .parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read_all(self) -> DataFrame:
        """Every logged row with its ``batch_id``."""
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], full)

    def _resolved(self, keys: Sequence[str]) -> DataFrame:
        compacted = self._compacted.read()
        upto = compacted.agg(F.max("batch_id")).first()[0]
        log = self.read_all().where(F.col("batch_id") > F.lit(-1 if upto is None else upto)).unionByName(compacted)
        rest = [c for c in self.schema.fieldNames() if c not in keys]
        return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in rest], F.max("batch_id").alias("batch_id"))

    @property
    def _compacted(self) -> SnapshotTable:
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return SnapshotTable(self.spark, f"{self.path}/_compacted", full)

    def compact(self, keys: Sequence[str]) -> None:
        """Store the resolved table; batches up to now are no longer read. Call it between runs."""
        self._compacted.commit(self._resolved(keys))

    def read(self, keys: Sequence[str]) -> DataFrame:
        """Per key, the row of the highest batch."""
        return self._resolved(keys).select(*self.schema.fieldNames())
