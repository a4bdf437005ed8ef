"""Write-once table storage on any Hadoop file system.

Jobs save each stage as a table. Reruns are idempotent: they skip complete tables and build the rest,
so no work is repeated and no rows are duplicated. Saving a table also truncates Spark's lineage, so
executor loss causes a re-read rather than a recomputation. Nothing in a caller's folder is ever deleted.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A DataFrame, or a callable that builds one and is invoked only if the table has not been saved yet.
Rows = DataFrame | Callable[[], DataFrame]

COMPLETE_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_log = logging.getLogger(__name__)
_scratch_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scoped_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("scratch_of_block")


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="flamewatch-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Folder:
    """A path that may not exist yet. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession = field(repr=False)
    path: str
    is_fresh: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Folder:
        """Return a uniquely named folder under the shared root."""
        return (
            cls(spark, shared_root(spark), is_fresh=True)
            / "flamewatch"
            / f"{name}-{uuid.uuid4().hex}"
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", self.is_fresh)

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = _get_fs_and_path(self)
        return file_system.exists(path)

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed write."""
        return (self / COMPLETE_MARKER).exists()

    def size(self) -> int:
        """Return the total size in bytes of all files in this folder, recursively."""
        file_system, path = _get_fs_and_path(self)
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        file_system, path = _get_fs_and_path(self)
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def has_any(self, prefix: str) -> bool:
        """Return whether any child's name starts with ``prefix``. Short-circuits, since each name costs JVM calls."""
        file_system, path = _get_fs_and_path(self)
        statuses = file_system.listStatus(path) if file_system.exists(path) else ()
        return any(status.getPath().getName().startswith(prefix) for status in statuses)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table in this folder, which must be complete."""
        if not self.is_complete():
            raise FileNotFoundError(f"no complete table at {self.path}")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path
        )

    def store(self, rows: Rows, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as Parquet unless the table is already complete, and return the saved table.

        If ``rows`` is callable, any scratch tables it creates are deleted once its result is saved.
        """
        if callable(rows):
            with releasing_scratch():
                return (
                    self.read()
                    if self.is_complete()
                    else self.store(rows(), partition_by)
                )
        self.write(rows, "parquet", partition_by)
        stored_df = self.read(rows.schema)
        return stored_df.select(*rows.columns) if partition_by else stored_df

    def write(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write ``rows`` unless the table is already complete. Partial output from a failed write is renamed first."""
        if self.is_complete():
            _log.info("keeping %s from an earlier run", self.path)
            return
        if self.exists():
            self._set_aside()
        _log.info("writing %s", self.path)
        rows.write.format(file_format).options(
            **options, **_SUCCESS_MARKER_OPTIONS
        ).partitionBy(*partition_by).save(self.path)

    def claim(self, **settings: object) -> Folder:
        """Record a fingerprint of each setting used to build this folder's tables, and fail if one has changed.

        Reruns reuse saved tables, so a rerun with different settings would return stale results.
        Expensive settings may be passed as callables. A ``fresh`` folder is never reused, so it records nothing.
        """
        if self.is_fresh:
            return self
        existing_names = self.names()
        for setting, value in settings.items():
            prefix = f"_made_from_{setting}-"
            marker = (
                prefix
                + uuid.uuid5(
                    uuid.NAMESPACE_URL, repr(value() if callable(value) else value)
                ).hex
            )
            if any(
                name.startswith(prefix) and name != marker for name in existing_names
            ):
                raise ValueError(
                    f"{self.path} holds results for another {setting!r}; choose a new output folder"
                )
            if marker not in existing_names:
                file_system, path = _get_fs_and_path(self / marker)
                file_system.create(path).close()
        return self

    def _set_aside(self) -> None:
        file_system, path = _get_fs_and_path(self)
        backup_name = f"_unfinished-{uuid.uuid4().hex}"
        _log.warning(
            "setting aside the unfinished table %s as %s", self.path, backup_name
        )
        if not file_system.rename(
            path,
            self.spark._jvm.org.apache.hadoop.fs.Path(path.getParent(), backup_name),
        ):
            raise OSError(f"cannot set aside the unfinished table at {self.path}")


def materialize(rows: Rows, name: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared folder, so that a job can reuse them without recomputation.

    The table gets its own folder, which is deleted by ``release`` or when the application exits.
    If ``rows`` is callable, ``spark`` is required.
    """
    folder = Folder.fresh(spark or rows.sparkSession, name)
    stored_df = folder.store(rows)
    file_system, path = _get_fs_and_path(folder)
    file_system.deleteOnExit(path)
    _scratch_folders[stored_df] = folder
    _scoped_scratch_tables.get([]).append(stored_df)
    return stored_df


def release(table: DataFrame) -> None:
    """Delete a scratch table returned by ``materialize``. The table must not be read afterwards."""
    file_system, path = _get_fs_and_path(_scratch_folders.pop(table))
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Track the scratch tables created in this context, and ``release`` them on exit."""
    scratch_tables: list[DataFrame] = []
    token = _scoped_scratch_tables.set(scratch_tables)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for table in scratch_tables:
            if table in _scratch_folders:
                release(table)


def signature(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Return a fingerprint of the path, length and modification time of every data file under ``paths``.

    Reruns compare it to detect changed input. Spark only lists the files, and does not read their contents.
    """
    if not paths:
        return ()
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    return tuple(
        files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_fs_and_path(folder: Folder):
    """Return the Hadoop ``FileSystem`` and ``Path`` of a folder."""
    path = folder.spark._jvm.org.apache.hadoop.fs.Path(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path
