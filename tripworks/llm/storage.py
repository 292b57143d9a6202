"""Session settings and stored intermediate tables for the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripworks.session import configure, new_run_dir

# Arrow batches are bounded by bytes as well as rows, so long texts cannot fill a Python worker.
ARROW_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scopes: list[list[Callable[[], None]]] = []


def on_release(free: Callable[[], None]) -> None:
    """Have ``free`` called at the end of the innermost :func:`released` block, if there is one."""
    if _scopes:
        _scopes[-1].append(free)


@contextmanager
def released() -> Iterator[None]:
    """Free the bitmaps and intermediate tables made within the block; results that need them must be stored by its end."""
    _scopes.append([])
    try:
        yield
    finally:
        for free in _scopes.pop():
            free()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and the Arrow batch bounds."""
    configure(spark)
    for key, value in ARROW_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


class Scratch:
    """Intermediate tables of one run, written to the session's shared storage.

    A stored table is computed once and read back, which cuts the lineage: a
    lost executor costs only the tasks it was running.  The shuffle files that
    led to it are deleted as soon as it is stored, and the tables at the end of
    the :func:`released` block that this object was made in.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self._count = 0
        on_release(self._delete)

    def keep(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and return it as read back."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}"
        before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def _delete(self) -> None:
        """Delete this run's own folder, which no other run writes to."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
