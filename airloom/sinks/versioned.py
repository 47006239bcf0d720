"""Versioned Parquet tables that are safe to update because existing files are never modified.

Each update writes a new ``version=N`` directory and is committed once Spark adds the ``_SUCCESS``
marker. A failure at any point leaves earlier versions intact, and retrying the same version
overwrites only the failed attempt's output. Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.sinks.files import build_date_partitioned_writer
from airloom.sources.tables import create_small_dataframe
from airloom.storage import FileSystemClient

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _parse_version(path: str) -> int:
    """Extract the version number from the ``version=N`` parent directory of ``path``."""
    return int(path.split("/")[-2].removeprefix("version="))


class VersionedTable:
    """A table of numbered versions, read as snapshots (``read_latest``) or as a log (``read_all``)."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = FileSystemClient(spark, path)
        self._own_versions: set[int] = set()

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(
            map(_parse_version, self._files.find(self._path, "version=*/_SUCCESS"))
        )

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def has(self, version: int) -> bool:
        return self._files.exists(f"{self._folder(version)}/_SUCCESS")

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Commit ``df`` as a version, by default the next. No-op if it is already committed."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        if not self.has(version):
            self.replace(df, version)
        return version

    def replace(self, df: DataFrame, version: int) -> None:
        """Write or overwrite a version, which must be new or not yet in use by any reader."""
        writer = (
            self._writer(df).mode("overwrite").option(_SUCCESS_MARKER_OPTION, "true")
        )
        writer.parquet(self._folder(version))
        self._own_versions.add(version)

    def read_version(self, version: int) -> DataFrame:
        return self._read([self._folder(version)]).drop("version")

    def read_latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none is committed."""
        return self._read([*map(self._folder, self.versions()[-1:])]).drop("version")

    def read_all(self) -> DataFrame:
        """Read all committed versions."""
        return self._read([*map(self._folder, self.versions())]).drop("version")

    def read_newest_per(self, key_col: str) -> DataFrame:
        """Return the row with the highest version for each key."""
        log_df = self._read([*map(self._folder, self.versions())])
        latest_row = F.max_by(
            F.struct(*log_df.drop("version").columns), "version"
        ).alias("newest")
        return log_df.groupBy(key_col).agg(latest_row).select("newest.*")

    def _retire_all_but(self, retained_versions: Collection[int]) -> None:
        """Delete unretained versions written by this instance. Those from earlier runs are kept."""
        for version in self._own_versions.difference(retained_versions):
            self._files.remove_folder(self._folder(version))
            self._own_versions.remove(version)

    def _folder(self, version: int) -> str:
        return f"{self._path}/version={version}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self._schema}, version bigint"
        if not paths:
            return create_small_dataframe(self._spark, [], schema)
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
        return df.select(*StructType.fromDDL(schema).names)


class SnapshotTable(VersionedTable):
    """A table where each version is a full snapshot. The previous one is kept for active readers."""

    def replace(self, df: DataFrame, version: int) -> None:
        super().replace(df, version)
        self._retire_all_but(sorted(self._own_versions)[-2:])

    def read_before(self, version: int) -> DataFrame:
        """Read the latest snapshot before ``version``. Skips listing if versions are consecutive."""
        if self.has(version - 1):
            return self.read_version(version - 1)
        earlier_paths = [self._folder(v) for v in self.versions() if v < version]
        return self._read(earlier_paths[-1:]).drop("version")

    def superseded_folders(self) -> list[str]:
        """List obsolete version directories from earlier runs that a retention policy may delete."""
        return [self._folder(version) for version in self.versions()[:-1]]


class AggregateTable(VersionedTable):
    """A table of partial aggregates, appended per batch and merged on read.

    Every 4th batch also compacts the previous 3, every 16th the previous 15, and so on. Each row is
    therefore rewritten O(log n) times, and the active versions can be derived from the batch ID
    alone. ``combine`` must return one row per key and accept its own output as input.
    """

    FOLD = 4

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._combine = combine

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Batch IDs must be sequential, starting at 0."""
        active_before = self._current(batch_id - 1)
        active_after = self._current(batch_id)
        to_compact = self._read(
            [self._folder(version) for version in active_before - active_after]
        ).drop("version")
        self.commit(self._combine(df.unionByName(to_compact)), batch_id)
        self._retire_all_but(active_before | active_after)

    def read(self) -> DataFrame:
        paths = [*map(self._folder, self._current(self.latest_version()))]
        return self._combine(self._read(paths).drop("version"))

    def superseded_folders(self) -> list[str]:
        """List obsolete version directories from earlier runs that a retention policy may delete."""
        active_versions = self._current(self.latest_version())
        return [
            self._folder(version)
            for version in self.versions()
            if version not in active_versions
        ]

    def _current(self, last_batch_id: int | None) -> set[int]:
        """Return the versions that together cover all batches through ``last_batch_id``."""
        versions = set()
        remaining_batches = 0 if last_batch_id is None else last_batch_id + 1
        span = 1
        while remaining_batches:
            while remaining_batches % (span * self.FOLD) == 0:
                span *= self.FOLD
            versions.add(remaining_batches - 1)
            remaining_batches -= span
        return versions


class DailyTable(VersionedTable):
    """A table partitioned by ``date``, where each version replaces only the partitions it contains."""

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current rows and their ``version`` for the given ISO dates (default: all)."""
        path_by_date = self._current_folders()
        requested_dates = path_by_date.keys() if dates is None else dates
        return self._read(
            [path for date, path in path_by_date.items() if date in requested_dates]
        )

    def read_changed_after(self, version: int | None) -> DataFrame:
        """Read the current rows of partitions written after ``version``, or of all if it is None."""
        current_paths = self._current_folders().values()
        min_version = 0 if version is None else version + 1
        return self._read(
            [path for path in current_paths if _parse_version(path) >= min_version]
        )

    def superseded_folders(self) -> list[str]:
        """List version directories, excluding the latest, whose partitions have all been replaced."""
        active_versions = {
            _parse_version(path) for path in self._current_folders().values()
        }
        return [
            self._folder(version)
            for version in self.versions()[:-1]
            if version not in active_versions
        ]

    def _committed_folders(self) -> list[str]:
        """List the date partition directories of all committed versions, oldest version first."""
        committed_versions = set(self.versions())
        partition_paths = sorted(
            self._files.find(self._path, "version=*/date=*"), key=_parse_version
        )
        return [
            path
            for path in partition_paths
            if _parse_version(path) in committed_versions
        ]

    def _current_folders(self) -> dict[str, str]:
        return {path.rpartition("=")[2]: path for path in self._committed_folders()}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return build_date_partitioned_writer(df)


def collect_distinct_dates(df: DataFrame) -> set[str]:
    """Return the distinct ``date`` values as ISO strings. Low cardinality makes them safe to collect."""
    dates_df = df.select("date").distinct().select(F.col("date").cast("string"))
    return {row.date for row in dates_df.collect()}
