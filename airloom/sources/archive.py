"""Readers for the archive of gzipped sensor lines, partitioned by location and year."""

from collections.abc import Iterator
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.measures import is_spike
from airloom.functions.parsing import split_lines
from airloom.schemas import ARCHIVE_OBJECTS_SCHEMA, PM25_METRIC
from airloom.sources import gunzip, manifest
from airloom.sources.feed import parse_lines
from airloom.sources.tables import read_file_table, read_table
from airloom.storage import FileSystemClient, materialize
from airloom.task_files import Folder

cloudpickle.register_pickle_by_value(gunzip)

ArchiveLayout = Literal["table", "folder"]

DATA_SUFFIX = ".csv.gz"
REQUEST_KEY_COLUMNS = ("location_id", "year")
OBJECT_COLUMNS = ("object_key", *REQUEST_KEY_COLUMNS)

_OBJECTS_SCHEMA = "object_key string, location_id string, year int"
_PREFIX_PATTERN = r"(?s)^records/csv\.gz/locationid=.+?/year=\d+/"
_PREFIXES_PER_TASK = 100


def _is_data_object() -> Column:
    return F.col("object_key").endswith(DATA_SUFFIX)


def _filter_new_data_objects(objects: DataFrame, known: DataFrame | None) -> DataFrame:
    data_objects = objects.filter(_is_data_object())
    return (
        data_objects
        if known is None
        else data_objects.join(known, "object_key", "anti")
    )


class ArchiveTable:
    """An archive stored as a Parquet table with ``ARCHIVE_OBJECTS_SCHEMA``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @staticmethod
    def _requested(objects: DataFrame, requests: DataFrame) -> DataFrame:
        prefix = F.regexp_extract("object_key", _PREFIX_PATTERN, 0)
        return objects.join(requests, prefix == F.col("prefix")).select(
            *OBJECT_COLUMNS, "payload"
        )

    def listing(self, requests: DataFrame) -> DataFrame:
        """List all objects under the requested prefixes, with their size as ``payload_bytes``."""
        objects = self._requested(
            read_table(self._spark, self._path, ARCHIVE_OBJECTS_SCHEMA), requests
        )
        return objects.select(
            *OBJECT_COLUMNS, F.octet_length("payload").alias("payload_bytes")
        )

    def payloads(
        self, requests: DataFrame, known: DataFrame | None = None
    ) -> DataFrame:
        """Read the requested data objects with their ``payload``, skipping keys in ``known``."""
        objects = read_file_table(self._spark, self._path, ARCHIVE_OBJECTS_SCHEMA)
        return _filter_new_data_objects(self._requested(objects, requests), known)


def _list_prefixes(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    archive_dir = Folder(root)
    for batch in batches:
        for row_index, prefix in enumerate(batch["prefix"].to_pylist()):
            if keys := archive_dir.names(prefix):
                yield batch.take([row_index] * len(keys)).set_column(
                    0, "object_key", pa.array(keys)
                )


def _read_objects(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    archive_dir = Folder(root)
    for batch in batches:
        for row_index, key in enumerate(batch["object_key"].to_pylist()):
            yield batch.slice(row_index, 1).append_column(
                "payload", pa.array([archive_dir.read_bytes(key)])
            )


class ArchiveFolder:
    """An archive stored in a bucket or directory. Tasks list only the requested prefixes."""

    def __init__(self, spark: SparkSession, root: str):
        fs = FileSystemClient(spark, root)
        if not fs.exists(root):
            raise FileNotFoundError(f"There is no archive at {root}")
        self._uri = fs.uri(root)
        self._cores = spark.sparkContext.defaultParallelism

    def listing(self, requests: DataFrame) -> DataFrame:
        """List all objects under the requested prefixes without opening them."""
        task_count = max(self._cores, requests.count() // _PREFIXES_PER_TASK)
        # A slash in a location ID could allow path traversal outside the archive root.
        safe_requests = requests.filter(~F.col("location_id").contains("/"))
        prefixes = safe_requests.select("prefix", *REQUEST_KEY_COLUMNS).repartition(
            task_count
        )
        return prefixes.mapInArrow(partial(_list_prefixes, self._uri), _OBJECTS_SCHEMA)

    def payloads(
        self, requests: DataFrame, known: DataFrame | None = None
    ) -> DataFrame:
        """Read the requested data objects with their ``payload``, skipping keys in ``known``."""
        new_objects = _filter_new_data_objects(self.listing(requests), known)
        return new_objects.mapInArrow(
            partial(_read_objects, self._uri), f"{_OBJECTS_SCHEMA}, payload binary"
        )


Archive = ArchiveTable | ArchiveFolder


def open_archive(spark: SparkSession, path: str, layout: ArchiveLayout) -> Archive:
    return (
        ArchiveFolder(spark, path) if layout == "folder" else ArchiveTable(spark, path)
    )


class DecompressedObjects:
    """Archive objects decompressed once and materialized for reuse in parsing and reporting."""

    def __init__(self, payloads: DataFrame, block_bytes: int = gunzip.BLOCK_BYTES):
        decompress = partial(gunzip.unpack_batches, block_bytes=block_bytes)
        blocks = payloads.mapInArrow(
            decompress, f"{_OBJECTS_SCHEMA}, block_no int, text string"
        )
        self._blocks = materialize(blocks, "unpacked", compression="zstd")

    def objects(self) -> DataFrame:
        """Return one row per object, flagged ``is_damaged`` unless it is complete, valid gzip."""
        return self._blocks.groupBy(*OBJECT_COLUMNS).agg(
            F.max(F.isnull("text")).alias("is_damaged")
        )

    def damaged(self) -> DataFrame:
        return self._blocks.filter(F.isnull("text")).select(*OBJECT_COLUMNS)

    def sound_blocks(self) -> DataFrame:
        """Return the ``text`` blocks of valid objects. Corrupt multi-block objects are rare."""
        corrupt_keys = self._blocks.filter(
            F.isnull("text") & (F.col("block_no") > 0)
        ).select("object_key")
        text_blocks = self._blocks.dropna(subset="text")
        if corrupt_keys.isEmpty():
            return text_blocks
        return text_blocks.join(
            materialize(corrupt_keys, "spoilt"), "object_key", "anti"
        )

    def lines(self) -> DataFrame:
        """Return the parsed lines of valid objects."""
        line = F.explode(split_lines(F.col("text"))).alias("line")
        return parse_lines(self.sound_blocks().select(*OBJECT_COLUMNS, line)).drop(
            "line"
        )


def fetch_objects(
    archive: Archive, requests: DataFrame, known: DataFrame | None = None
) -> DecompressedObjects:
    """Read and decompress each requested data object once, skipping keys in ``known``."""
    return DecompressedObjects(archive.payloads(requests, known))


def empty_prefixes(archive: Archive, requests: DataFrame) -> DataFrame:
    """Return the requests that match no archive objects, without reading any payloads."""
    matched_keys = archive.listing(requests).select(*REQUEST_KEY_COLUMNS).distinct()
    return requests.join(matched_keys, list(REQUEST_KEY_COLUMNS), "anti")


def _sum_by_group(
    df: DataFrame, groups: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Sum ``metrics`` over ``df`` for each key in ``groups``, defaulting to 0 for empty groups."""
    group_cols = groups.columns
    return (
        df.select(*group_cols, *(expr.alias(name) for name, expr in metrics.items()))
        .unionByName(groups, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics))
    )


def build_coverage_report(archive: ArchiveTable, requests: DataFrame) -> DataFrame:
    """Count the objects, bytes, lines and corrupt objects for each request."""
    decompressed = fetch_objects(archive, requests)
    corrupt_objects = decompressed.damaged().select(
        *REQUEST_KEY_COLUMNS, F.lit(1).alias("damaged")
    )
    text_blocks = decompressed.sound_blocks().select(*REQUEST_KEY_COLUMNS, "text")
    combined_df = archive.listing(requests)
    for df in (corrupt_objects, text_blocks):
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    metrics = {
        "object_count": F.isnotnull("object_key").cast("int"),
        "payload_bytes": F.col("payload_bytes"),
        "data_object_count": _is_data_object().cast("int"),
        "damaged_count": F.col("damaged"),
        "line_count": F.array_size(split_lines(F.col("text"))),
    }
    return _sum_by_group(combined_df, requests.select(*REQUEST_KEY_COLUMNS), metrics)


def summarize_by_country(archive: Archive, location_manifest: DataFrame) -> DataFrame:
    """Summarize PM2.5 and count requested and reporting locations by country and year.

    Lines are pre-aggregated by location and year, so a location listed under two countries
    counts toward both without being decompressed twice.
    """
    location_stats = (
        fetch_objects(archive, manifest.requests(location_manifest))
        .lines()
        .filter(F.col("metric") == PM25_METRIC)
        .dropna(subset=["ts", "value"])
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.count("*").alias("values"),
            F.count_if(is_spike(F.col("value"))).alias("spikes"),
            F.sum("value").alias("total"),
        )
    )
    country_requests = (
        manifest.expand_manifest(location_manifest)
        .select("country", *REQUEST_KEY_COLUMNS)
        .distinct()
    )
    return (
        country_requests.join(location_stats, list(REQUEST_KEY_COLUMNS), "left")
        .fillna(0, subset=["values", "spikes"])
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("requested_locations"),
            F.count_if(F.col("values") > 0).alias("reporting_locations"),
            F.sum("values").alias("value_count"),
            F.sum("spikes").alias("unhealthy_count"),
            F.try_divide(F.sum("total"), F.sum("values")).alias("avg_pm2_5"),
        )
    )
