"""Hadoop file system operations and scratch storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class FileSystemClient:
    """Client for the file system at ``location``. For metadata and small files, not bulk data."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def find(self, folder: str, pattern: str) -> Iterator[str]:
        """Return the full paths under ``folder`` that match a glob pattern."""
        escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
        matches = (
            self._system.globStatus(self._path(f"{escaped_folder}/{pattern}")) or ()
        )
        return (match.getPath().toString() for match in matches)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, label: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent}/airloom-{label}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def remove_folder(self, path: str) -> None:
        """Delete recursively. Use only on directories the caller created during this run."""
        self._system.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/.{name}.draft"
        with closing(self._system.create(self._path(temp_path))) as file:
            file.write(text.encode())
        self.move(temp_path, path)

    def set_modified(self, path: str, mtime_ms: int) -> None:
        self._system.setTimes(self._path(path), mtime_ms, -1)

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as file:
            return file.readAllBytes().decode()

    def copy_in(self, source: str, target: str) -> None:
        """Copy a small directory from any file system and publish it atomically at ``target``."""
        conf = self._system.getConf()
        source_path = self._path(source)
        temp_path = f"{target}.{uuid.uuid4().hex}.draft"
        self._hadoop.FileUtil.copy(
            source_path.getFileSystem(conf),
            source_path,
            self._system,
            self._path(temp_path),
            False,
            conf,
        )
        self.move(temp_path, target)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise FileExistsError rather than overwrite the target."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(f"Cannot move {source}: {target} exists")
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Cannot move {source} to {target}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airloom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory in shared cluster storage that is deleted when the application exits."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystemClient(spark, checkpoint_dir).make_temporary_folder(
        checkpoint_dir, label
    )


def materialize(rows: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, freezes nondeterministic values and gives
    the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
