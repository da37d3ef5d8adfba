"""A table with one row per key that a stream keeps current.

Parquet files can't be changed, so every batch writes only its changes: new values and removed
keys.  Reading puts the latest change of each key over the base table.  After
``BATCHES`` batches the changes are merged into a new base, so reading never meets
more than that many pieces, and a batch never rewrites rows that it doesn't change.

A restarted stream repeats its last batch.  Changes carry their batch number: the repeated batch
reads the table as it was before and replaces its own changes, so nothing is applied twice.  Places are
reused, two for the base and ``BATCHES`` for changes, which bounds the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.plans.workspace import is_complete, mark_complete, path_exists

BATCHES = 16


class KeyedTable:
    """Rows of ``columns`` (a schema string), one for each value of ``keys``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, columns: str, keys: tuple[str, ...]):
        self.spark = spark
        self.path = path
        self.schema = columns
        self.columns = spark.createDataFrame([], columns).columns
        self.keys = list(keys)

    def _changes(self) -> DataFrame:
        schema = f"{self.schema}, _batch bigint, _removed boolean"
        if path_exists(self.spark, f"{self.path}/changes"):
            return self.spark.read.schema(schema).parquet(f"{self.path}/changes")
        return self.spark.createDataFrame([], f"{schema}, place int")

    def _base_place(self, version: int) -> str:
        return f"{self.path}/base-{version // BATCHES % 2}"

    def _base_path(self, version: int) -> str:
        return f"{self._base_place(version)}/version={version}"

    def _base(self, version: int) -> DataFrame:
        if version:
            return self.spark.read.schema(self.schema).parquet(self._base_path(version))
        return self.spark.createDataFrame([], self.schema)

    def _last_batch(self, before: int | None = None) -> int:
        changes = self._changes()
        if before is not None:
            changes = changes.where(F.col("_batch") < before)
        return changes.agg(F.coalesce(F.max("_batch"), F.lit(-1))).first()[0]

    def next_batch(self) -> int:
        """The number after that of the last batch; 0 for a new table."""
        return self._last_batch() + 1

    def at(self, batch: int) -> DataFrame:
        """The rows after ``batch``."""
        if batch < 0:
            return self._base(0)
        version = batch - batch % BATCHES
        places = F.col("place").between(0, batch % BATCHES)
        changes = self._changes().where(places & F.col("_batch").between(version, batch) & F.col(self.keys[0]).isNotNull())
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*self.columns, "_removed"), "_batch").alias("_last"))
        unchanged = self._base(version).join(latest.select(*self.keys), self.keys, "left_anti").select(*self.columns)
        return unchanged.unionByName(latest.where("NOT _last._removed").select("_last.*").drop("_removed"))

    def now(self) -> DataFrame:
        """The rows after the last batch."""
        return self.at(self._last_batch())

    def before(self, batch: int) -> DataFrame:
        """The rows before ``batch``, which is about to be applied; merges earlier changes when it is time to."""
        version = batch - batch % BATCHES
        if version and not is_complete(self.spark, self._base_path(version)):
            merged = self.at(self._last_batch(before=version)).withColumn("version", F.lit(version))
            merged.write.partitionBy("version").mode("overwrite").parquet(self._base_place(version))
            mark_complete(self.spark, self._base_path(version))
        return self.at(batch - 1) if batch > version else self._base(version)

    def apply(self, batch: int, changed: DataFrame, removed: DataFrame | None = None) -> None:
        """Stores the rows of ``changed``, and removes the other keys of ``removed``, as the changes of ``batch``."""
        rows = changed.select(*self.columns, F.lit(False).alias("_removed"))
        if removed is not None:
            both = rows.unionByName(removed.select(*self.keys, F.lit(True).alias("_removed")), allowMissingColumns=True)
            best = both.groupBy(*self.keys).agg(F.min_by(F.struct(*self.columns, "_removed"), "_removed").alias("_row"))
            rows = best.select("_row.*")
        # A row without a key marks the batch as applied even if it changes nothing.
        applied = self.spark.createDataFrame([(True,)], "_removed boolean")
        rows = rows.unionByName(applied, allowMissingColumns=True).withColumn("_batch", F.lit(batch).cast("bigint"))
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/place={batch % BATCHES}")

    def changed_in(self, batch: int) -> DataFrame:
        """The rows that ``batch`` stored."""
        own = (F.col("place") == batch % BATCHES) & (F.col("_batch") == batch) & ~F.col("_removed")
        return self._changes().where(own).select(*self.columns)
