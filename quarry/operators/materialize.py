"""Cutting lineage by writing a DataFrame to the shared folder and reading it back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_work_path, path_join

#: Spark then deletes an execution's shuffle files when it ends, not when the driver next
#: collects its garbage, so a long job needs disk for one step at a time.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, free its shuffle files, and read it back."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh folder under the shared checkpoint
    folder) and return a DataFrame reading it back.

    Iterative jobs call this once per round: the plan stays small, and a lost executor
    only costs the current round because earlier rounds are durable files rather than
    cached blocks.
    """
    return store(df, path or new_work_path(df.sparkSession, name), partition_by)


def publish(result: DataFrame, name: str, out: str | None, write: Callable[[DataFrame, str], None], order: tuple[str, ...] = ()) -> DataFrame:
    """Work out ``result`` once, write it with ``write`` to ``out`` (a fresh folder under the
    shared one by default), sorted by ``order``, and return it."""
    spark = result.sparkSession
    stored = materialize(result, name)
    ordered = stored.orderBy(*order) if order else stored
    write(ordered, out or new_work_path(spark, f"{name}-output"))
    return ordered


class WorkTables:
    """Intermediate tables of one run, in a fresh folder of the shared one.

    A long job drops each table once nothing reads it any more, so that it needs disk for
    a few of its steps, not for all of them.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder = spark, new_work_path(spark, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and read it back."""
        return store(df, path_join(self.folder, name))

    def drop(self, *names: str) -> None:
        """Delete tables that this object stored."""
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(path_join(self.folder, name))
            path.getFileSystem(conf).delete(path, True)
