"""Tests for file writers, versioned tables and scratch storage."""

import datetime
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from airloom import schemas
from airloom.session import session_settings
from airloom.sinks.files import sort_for_write, overwrite_and_read_back, write_table
from airloom.sinks.line_files import write_line_files
from airloom.sinks.versioned import (
    AggregateTable,
    DailyTable,
    SnapshotTable,
    VersionedTable,
)
from airloom.sources.tables import read_large_table
from airloom.storage import CHECKPOINT_DIR_SETTING, FileSystemClient, materialize
from tests import odd_tables
from tests.comparison import assert_rows_equal, at
from tests.folders import read_csv_records, list_part_files

MONDAY = datetime.date(2024, 3, 4)
TUESDAY = datetime.date(2024, 3, 5)
DATED_SCHEMA = "value int, date date"


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_edge_case_readings_round_trip(frame, tmp_path, file_format):
    regions = ("a\rb", "a\r\nb", "back\\", '\\"', '""', "#", "null", " ", "x" * 5000)
    rows = [
        *odd_tables.READINGS,
        *((at(), region, 1e-300, 0.1 + 0.2, 1e22) for region in regions),
    ]
    assert_rows_equal(
        overwrite_and_read_back(frame(rows), str(tmp_path / "rows"), file_format),
        rows,
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("region", "is_split"), [('a,"b"\r', True), ("two\nlines", False)]
)
def test_csv_file_is_splittable_unless_it_has_multiline_values(
    spark, frame, tmp_path, region, is_split
):
    rows = [
        (at(hour), name, 1.0, None, 3.0)
        for hour in range(300)
        for name in (region, "", None)
    ]
    write_table(frame(rows).coalesce(1), str(tmp_path / "rows"), "csv")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = read_large_table(
            spark, str(tmp_path / "rows"), schemas.READINGS_SCHEMA, "csv"
        )
        assert (df.rdd.getNumPartitions() > 8) == is_split
        assert_rows_equal(df, rows)


def test_large_partition_is_split_into_csv_files_for_parallel_reads(spark, tmp_path):
    written_df = overwrite_and_read_back(
        spark.range(0, 600_000, 1, 1), str(tmp_path / "rows"), "csv"
    )
    assert_rows_equal(
        written_df.groupBy(F.spark_partition_id()).count(), [(0, 500_000), (1, 100_000)]
    )
    assert [int(record["id"]) for record in read_csv_records(tmp_path / "rows")] == [
        *range(600_000)
    ]


def test_sorted_output_splits_skewed_key_across_files(spark, tmp_path):
    skewed_df = spark.range(0, 4000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 2000) AS key"
    )
    write_table(
        sort_for_write(skewed_df, "key", partitions=4), str(tmp_path / "rows"), "csv"
    )
    keys = [int(record["key"]) for record in read_csv_records(tmp_path / "rows")]
    assert len(keys) == 4000 and keys == sorted(keys)
    assert all(
        len(path.read_text().split()) < 2000
        for path in list_part_files(tmp_path / "rows")
    )


def test_line_files_respect_size_limits_and_sort_chronologically(frame, tmp_path):
    hours = [(i * 37) % 100 for i in range(100)]
    readings_df = frame((at(hour), "Alder", 1.5, -2.0, 3.0) for hour in hours)
    write_line_files(
        readings_df, str(tmp_path / "lines"), lines_per_file=2, files_per_folder=3
    )
    paths = sorted((tmp_path / "lines").rglob("part-*"), key=str)
    files_per_dir = Counter(path.parent for path in paths)
    assert max(files_per_dir.values()) == 3 and len(files_per_dir) >= 50
    file_contents = [path.read_text().splitlines() for path in paths]
    assert max(map(len, file_contents)) == 2
    assert [line for lines in file_contents for line in lines] == [
        f"{at(hour)},Alder,{metric},{value}"
        for hour in range(100)
        for metric, value in zip(schemas.METRIC_TO_COLUMN, (1.5, -2.0, 3.0))
    ]


def test_committing_existing_version_is_noop(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "value int")
    assert table.read_latest().isEmpty()
    table.commit(frame([[1]], "value int"), 9)
    table.commit(frame([[2]], "value int"), 9)
    assert table.commit(frame([[3]], "value int")) == 10
    assert_rows_equal(table.read_all(), [[1], [3]])
    assert_rows_equal(table.read_latest(), [[3]])


def test_failed_update_leaves_table_unchanged(spark, frame, tmp_path):
    table = DailyTable(spark, str(tmp_path), DATED_SCHEMA)
    table.commit(frame([(1, MONDAY), (2, TUESDAY)], DATED_SCHEMA))
    uncommitted_dir = tmp_path / "version=1" / f"date={MONDAY}"
    uncommitted_dir.mkdir(parents=True)
    # Simulate a truncated Parquet file left by a killed task.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert_rows_equal(table.read(), [(1, MONDAY, 0), (2, TUESDAY, 0)])

    table.commit(frame([(3, TUESDAY)], DATED_SCHEMA))
    assert_rows_equal(table.read(), [(1, MONDAY, 0), (3, TUESDAY, 1)])
    assert_rows_equal(table.read_changed_after(0), [(3, TUESDAY, 1)])


def test_version_is_superseded_when_all_date_partitions_are_replaced(
    spark, frame, tmp_path
):
    table = DailyTable(spark, str(tmp_path), DATED_SCHEMA)
    for dates in ([MONDAY, TUESDAY], [TUESDAY], [TUESDAY]):
        table.commit(frame([(0, date) for date in dates], DATED_SCHEMA))
    assert [Path(folder).name for folder in table.superseded_folders()] == ["version=1"]


def test_aggregate_table_updates_incrementally(spark, frame, tmp_path, monkeypatch):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    schema = "key int, amount long"
    table = AggregateTable(spark, str(tmp_path), schema, sum_by_key)
    with monkeypatch.context() as patch:
        patch.setattr(
            FileSystemClient,
            "find",
            Mock(side_effect=AssertionError("a batch listed the table")),
        )
        for batch_id in (*range(16), 15, 16, 17):
            rows = [(-1, 1), *((10 * batch_id + key, 1) for key in range(10))]
            table.add(frame(rows, schema), batch_id)
    assert_rows_equal(table.read(), [(-1, 18), *((key, 1) for key in range(180))])
    assert spark.read.parquet(str(tmp_path)).count() == 181 + 2


def test_snapshot_table_expires_only_versions_it_wrote(spark, frame, tmp_path):
    SnapshotTable(spark, str(tmp_path), "value int").commit(
        frame([[0]], "value int"), 0
    )
    table = SnapshotTable(spark, str(tmp_path), "value int")
    for version in (1, 2, 3, 5):
        table.commit(frame([[version]], "value int"), version)
    assert table.versions() == [0, 3, 5]
    assert_rows_equal(table.read_before(5), [[3]])


def test_materialize_persists_nondeterministic_values_in_checkpoint_dir(spark):
    materialized_df = materialize(
        spark.range(5).withColumn("draw", F.expr("uuid()")), "draws"
    )
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.union(materialized_df).distinct().count() == 5


def test_move_does_not_overwrite_existing_target(spark, tmp_path):
    for name in ("source", "target"):
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        FileSystemClient(spark, str(tmp_path)).move(
            str(tmp_path / "source"), str(tmp_path / "target")
        )
    assert (tmp_path / "target").read_text() == "target"
