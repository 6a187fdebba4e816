"""Hadoop file system helpers, and staging of intermediate results in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A file system path with an ownership flag. Only paths created by the current run can be removed."""

    spark: SparkSession
    path: str
    made_here: bool = False

    def __truediv__(self, name: str) -> Folder:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def sibling(self, suffix: str) -> Folder:
        """Return the sibling folder named by appending ``suffix`` to this folder's name."""
        return replace(self, path=self.path.rstrip("/") + suffix, made_here=False)

    def fresh(self, prefix: str) -> Folder:
        """Return a uniquely named subfolder owned by the current run."""
        return replace(self / f"{prefix}-{uuid.uuid4().hex}", made_here=True)

    def uri(self) -> str:
        """Return the fully qualified, escaped URI, with the scheme of the file system that Spark would use."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern, or an empty list if the folder is missing."""
        return sorted(status.getPath().getName() for status in self._entries(pattern))

    def paths(self, pattern: str) -> list[str]:
        """Return all paths matching a glob pattern, which may span multiple directory levels."""
        file_system, path = (self / pattern)._resolve()
        statuses = file_system.globStatus(path)
        return (
            [statuses[i].getPath().toString() for i in range(len(statuses))]
            if statuses is not None
            else []
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return len(self._entries(pattern)) > 0

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        file_system, path = (self / name)._resolve()
        file_system.createNewFile(path)

    def move_into(self, folder: Folder) -> None:
        """Move this file into another folder on the same file system, keeping its name."""
        (file_system, path), (_, target) = self._resolve(), folder._resolve()
        file_system.mkdirs(target)
        if not file_system.rename(path, (folder / path.getName())._resolve()[1]):
            raise OSError(f"{self.path} could not be moved into {folder.path}")

    def remove(self, *, at_exit: bool = False) -> None:
        """Delete the folder immediately, or on application exit if ``at_exit`` is set."""
        if not self.made_here:
            raise PermissionError(
                f"{self.path} was not made by this run and will not be removed"
            )
        file_system, path = self._resolve()
        if at_exit:
            file_system.deleteOnExit(path)
        else:
            file_system.delete(path, True)

    def _entries(self, pattern: str):
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return file_system.listStatus(
            path, _get_hadoop_fs_class(self.spark, "GlobFilter")(pattern)
        )

    def _resolve(self):
        path = _get_hadoop_fs_class(self.spark, "Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@lru_cache(maxsize=8)
def _get_hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


Location = str | Folder


def as_folder(spark: SparkSession, location: Location) -> Folder:
    """Convert a path or URI to a ``Folder``. An existing ``Folder`` is returned unchanged."""
    return location if isinstance(location, Folder) else Folder(spark, str(location))


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``, which all executors share and which outlives any of them."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tapelake-"))
        checkpoint_dir = context.getCheckpointDir()
    return Folder(spark, checkpoint_dir).fresh(f"tapelake-{purpose}")


_scopes: ContextVar[tuple[ExitStack, ...]] = ContextVar("staging_scopes", default=())


def stage(
    df: DataFrame,
    spark: SparkSession | None = None,
    *,
    result: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Materialize ``df`` as Parquet in the checkpoint directory and read it back, using ``spark`` if given.

    This truncates the lineage in a way that survives executor loss, and snapshots the data before its inputs are
    overwritten. It also gives the planner accurate size statistics, so a staged table is broadcast only if it is small.
    The files are deleted when the enclosing ``staging_scope`` or the application exits. With ``result``, they outlive
    the innermost scope. Set ``in_order`` for sorted data to delta-encode its integer columns.
    """
    spark = spark or df.sparkSession
    folder = scratch_folder(spark, "stage")
    scopes = _scopes.get()[:-1] if result else _scopes.get()
    if scopes:
        scopes[-1].callback(folder.remove)
    writer = df.write.option("parquet.writer.version", "v2") if in_order else df.write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        folder.path
    )
    if not scopes:
        folder.remove(at_exit=True)
    return spark.read.schema(df.schema).parquet(folder.path)


def cache_in_scope(df: DataFrame) -> DataFrame:
    """Cache ``df`` until the enclosing ``staging_scope`` exits.

    Nothing is written to the checkpoint directory. Partitions are recomputed after executor loss, so the result must
    not be used once its inputs are overwritten. Outside a scope nothing would unpersist it, so it is staged instead.
    """
    if not _scopes.get():
        return stage(df)
    _scopes.get()[-1].callback(df.unpersist)
    return df.persist()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Clean up data staged or cached within the block, or the decorated function, on exit."""
    with ExitStack() as scope:
        scope.callback(_scopes.reset, _scopes.set((*_scopes.get(), scope)))
        yield
