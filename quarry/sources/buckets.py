"""Tables stored in buckets of their key, so that an update rewrites only what it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.materialize import WorkTables
from quarry.session import path_join

BUCKET = "__bucket"


class BucketedTable:
    """A table with one row per key, spread over buckets by a hash of the key.

    Every update writes the buckets that it touches to a folder of its own,
    ``rows/<version>``, and then lists where each bucket is now in ``index/<version>``.
    Readers follow the newest complete list, so an update appears whole or not at all, an
    update that was stopped is never seen, and files of other buckets stay as they are.
    Folders that no list needs any more may be deleted once their readers have ended.

    Keys are not null. ``buckets`` must stay the same for the life of a table; choose it so
    that a bucket holds a few hundred megabytes. One process at a time may update a table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 buckets: int = 64) -> None:
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path, schema, keys, buckets

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The current rows; those of the buckets ``only``, if given."""
        folders = [self._folder(version, bucket) for bucket, version in self._index().items()
                   if only is None or bucket in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def put(self, changes: DataFrame) -> None:
        """Store ``changes``, at most one row per key: a row replaces the stored one with its
        key or is added. Putting the same rows again changes no result."""
        work = WorkTables(self.spark, "bucket-update")
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        work.store(changes.select(*self.schema.fieldNames()), "changes")
        # Read in the table's own session, since a stream's batches come in another one.
        changes = self.spark.read.schema(self.schema).parquet(path_join(work.folder, "changes"))
        touched = [row[0] for row in changes.select(bucket).distinct().collect()]  # at most one per bucket
        if touched:
            index, version = self._index(), self._newest() + 1
            kept = self.read(touched).join(changes.select(*self.keys), self.keys, "left_anti")
            # Large buckets are split over tasks and small ones share a task.
            rows = (kept.unionByName(changes).withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
                        .sortWithinPartitions(BUCKET, *self.keys))
            rows.write.mode("overwrite").partitionBy(BUCKET).parquet(path_join(self.path, "rows", str(version)))
            index.update(dict.fromkeys(touched, version))
            (self.spark.createDataFrame(list(index.items()), "bucket int, version long").coalesce(1)
                 .write.mode("overwrite").parquet(path_join(self.path, "index", str(version))))
        work.drop("changes")

    def _folder(self, version: int, bucket: int) -> str:
        return path_join(self.path, "rows", str(version), f"{BUCKET}={bucket}")

    def _index(self) -> dict[int, int]:
        """The version that holds each bucket's current rows."""
        newest = self._newest()
        if newest == 0:
            return {}
        listed = self.spark.read.parquet(path_join(self.path, "index", str(newest)))
        return {row.bucket: row.version for row in listed.collect()}

    def _newest(self) -> int:
        """The newest complete version; 0 for a table without rows."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        index = hadoop.Path(path_join(self.path, "index"))
        files = index.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        if not files.exists(index):
            return 0
        versions = sorted((int(entry.getPath().getName()) for entry in files.listStatus(index)), reverse=True)
        return next((v for v in versions if files.exists(hadoop.Path(path_join(self.path, "index", str(v), "_SUCCESS")))), 0)
