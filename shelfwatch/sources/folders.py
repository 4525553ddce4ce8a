"""Directory utilities for the cluster's shared file system."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def publish_as(self, target: "Folder") -> None:
        """Atomically rename this directory to ``target``, so readers never see partial output."""
        fs, source = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"cannot publish {self.path} as {target.path}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class _ScratchFolder(Folder):
    """A uniquely named temporary directory created by this run. No other kind is ever deleted."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{shared_folder(spark).path}/shelfwatch-scratch-{uuid4().hex}"
        )
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def discard(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


_scratch_scope: ContextVar[list[_ScratchFolder]] = ContextVar(
    "scratch folders of the current scope"
)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a shared scratch directory, deleted when the enclosing scope or application exits."""
    folder = _ScratchFolder(spark)
    _scratch_scope.get([]).append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, truncating its lineage in a way that survives executor loss.

    Writing a table is preferred to ``checkpoint()`` because it gives the optimizer accurate size
    statistics and allows column pruning. The files are deleted when the enclosing
    ``scratch_scope`` or the application exits.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch data on exit, so long-running jobs do not fill the disk."""
    folders = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.discard()
