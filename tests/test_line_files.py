"""Tests that directories of many small files are written and read using few tasks."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airloom import schemas
from airloom.jobs import station_prepare
from airloom.sinks.line_files import write_line_files, write_lines_by_name
from airloom.sources import line_files
from tests.comparison import at


def test_station_prepare_avoids_per_file_tasks_and_checksums(spark, frame, tmp_path):
    lines = [
        "Date;Time;CO(GT);T;RH",
        *(f"{at(n):%d/%m/%Y;%H.%M.%S};1;2;3" for n in range(200)),
    ]
    exports = [
        (1, line_no, "Alder", line) for line_no, line in enumerate(lines, start=1)
    ]
    frame(exports, schemas.STATION_LINES_SCHEMA).write.parquet(
        source := str(tmp_path / "exports")
    )
    written_df = station_prepare.run(spark, source, str(tmp_path), lines_per_file=1)
    assert written_df.count() == len(list(tmp_path.glob("pending/*/*/*"))) == 600
    assert written_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_write_line_files_overwrites_existing_output(frame, tmp_path):
    for row_count in (9, 2, 0):
        readings_df = frame(
            (at(hour), "Alder", 1.0, 2.0, 3.0) for hour in range(row_count)
        )
        write_line_files(readings_df, str(tmp_path / "a b"), lines_per_file=1)
        assert len(list(tmp_path.rglob("part-*"))) == 3 * row_count
        assert [path.name for path in (tmp_path / "a b").glob("_*")] == ["_SUCCESS"]


def test_failed_write_commits_no_line_files(spark, tmp_path):
    line_col = F.when(F.col("id") < 9, "fine").otherwise(F.raise_error("broken line"))
    lines_df = spark.range(0, 10, 1, 2).select(
        F.lit("part").alias("name"), line_col.alias("line")
    )
    with pytest.raises(Exception, match="broken line"):
        write_lines_by_name(lines_df, str(tmp_path), "group")
    assert not list(tmp_path.glob("group=*"))


def test_small_files_are_combined_into_size_limited_batches(tmp_path, monkeypatch):
    files = {f"{n}.txt": [f"{n} é" * line for line in range(n % 4)] for n in range(200)}
    for name, lines in files.items():
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    uri = tmp_path.as_uri()
    name_batches = [pa.record_batch({"name": list(files)})]
    expected = [
        {"source_file": f"{uri}/{n}", "line": line} for n in files for line in files[n]
    ]
    (batch,) = line_files._read_files(uri, name_batches)
    assert batch.to_pylist() == expected

    monkeypatch.setattr(line_files, "_CHARACTERS_PER_BATCH", 10 * len(uri))
    batches = list(line_files._read_files(uri, name_batches))
    assert pa.Table.from_batches(batches).to_pylist() == expected
    assert max(map(len, batches)) <= 12
