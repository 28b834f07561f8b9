"""Cluster file system helpers and intermediate tables that survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from threading import get_ident
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Force the `_SUCCESS` marker for writes that rely on it, since cluster config can disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Maps each thread ID to the scratch directories created in its innermost `scratch_scope`.
_SCRATCH_SCOPES: dict[int, list[str]] = {}


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds, by the file system's clock."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_empty_file(self) -> None:
        self._files.create(self._path).close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri()} to {target.uri()}")

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete recursively. Use only on paths that this run created under a generated name."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="macroloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under `shared_folder`. It is deleted on application exit."""
    location = Location(spark, f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}")
    location.make_folder()
    location.remove_at_exit()
    _SCRATCH_SCOPES.get(get_ident(), []).append(location.uri())
    return location.uri()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the `with` block when it exits.

    Data needed afterwards must be saved to a directory created before the block.
    """
    scratch_dirs: list[str] = []
    try:
        with _track_scratch_folders(scratch_dirs):
            yield
    finally:
        for folder in scratch_dirs:
            Location(spark, folder).remove()


def bind_current_scope(job: Callable[[], Any]) -> Callable[[], Any]:
    """Wrap `job` so that it uses this thread's scratch scope when run on another thread."""
    return _track_scratch_folders(_SCRATCH_SCOPES.get(get_ident(), []))(job)


@contextmanager
def _track_scratch_folders(scratch_dirs: list[str]) -> Iterator[None]:
    outer_scope, _SCRATCH_SCOPES[get_ident()] = (
        _SCRATCH_SCOPES.get(get_ident()),
        scratch_dirs,
    )
    try:
        yield
    finally:
        del _SCRATCH_SCOPES[get_ident()]
        if outer_scope is not None:
            _SCRATCH_SCOPES[get_ident()] = outer_scope


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a staging directory, then swap it in for `path` using two renames.

    A failed write leaves `path` unchanged. The previous version is kept in the hidden sibling
    directory `.versions`, where it can be restored or deleted manually.
    """
    recover_folder_swap(spark, path)
    version = f"{_versions_path(path)}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    current = Location(spark, path)
    staged = Location(spark, f"{version}.new")
    try:
        write(staged.uri())
    except Exception:
        staged.remove()
        raise
    if current.exists():
        current.move_to(Location(spark, f"{version}.old"))
    staged.move_to(current)


def recover_folder_swap(spark: SparkSession, path: str) -> None:
    """Complete a `replace_folder` call that was interrupted between its two renames."""
    current = Location(spark, path)
    if not current.exists():
        for staging_dir in Location(spark, f"{_versions_path(path)}/*.new").matches():
            if Location(spark, f"{staging_dir.removesuffix('.new')}.old").exists():
                Location(spark, staging_dir).move_to(current)


def _versions_path(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, ".versions", name)


def save(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a new `scratch_folder` and return a DataFrame that reads from it."""
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once and store the result in a scratch table.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so the result is broadcast only if it is small.
    """
    return save(df, scratch_folder(df.sparkSession, label))


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits."""
    folder = scratch_folder(df.sparkSession, "temporary")
    try:
        yield save(df, folder)
    finally:
        Location(df.sparkSession, folder).remove()


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")
