"""Streaming restart and recovery tests. Full-feed results are checked against reference SQL."""

import datetime
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import get_args
from urllib.parse import unquote_plus

import pytest

from airloom import schemas
from airloom.jobs import compaction, file_handoff, live_view, stream_ingest
from airloom.plans import stations
from airloom.sinks.line_files import write_line_files
from airloom.sinks.versioned import VersionedTable
from airloom.sources.feed import stream_lines
from airloom.sources.reading_files import audit_uncommitted, read_output_folder
from airloom.sources.tables import table_path
from airloom.storage import FileSystemClient
from airloom.streaming.backlog import Backlog
from airloom.streaming.handoff import RAW_LINES_SCHEMA
from airloom.streaming.ingest import ingest
from airloom.streaming.late_lines import get_late_line_table
from airloom.streaming.replay import FeedReplay, replay, restore_files
from airloom.streaming.runtime import append_to_files
from tests.comparison import assert_matches_sql, assert_rows_equal, at, to_tuples
from tests.folders import read_csv_records, deliver, delete_last_commit, list_part_files


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


def test_state_and_watermark_are_restored_after_restart(spark, inbox, output, caplog):
    deliver(inbox, f"{at(1)},Alder,PM2.5,5", f"{at(2)},Alder,PM2.5,6", "junk")
    first_row = (at(1), "Alder", 5, None, None)
    assert_rows_equal(stream_ingest.run(spark, str(inbox), str(output)), [first_row])

    late_line = f"{at(1)},Alder,humidity,1"
    on_time_line = f"{at(2)},Alder,humidity,40"
    deliver(inbox, late_line, on_time_line, f"{at(2, minutes=10)},Birch,PM2.5,7")
    expected = [first_row, (at(2), "Alder", 6, None, 40)]
    assert_rows_equal(stream_ingest.run(spark, str(inbox), str(output)), expected)
    assert "dropped 1 late rows" in caplog.text

    assert_rows_equal(stream_ingest.run(spark, str(inbox), str(output)), expected)
    assert len(read_csv_records(output / "readings")) == 2
    state_df = spark.read.format("statestore").load(str(output / "checkpoint"))
    assert_rows_equal(state_df.select("key.region"), [["Birch"]])


def test_uncommitted_files_are_ignored_and_can_be_audited(spark, inbox, output):
    deliver(inbox, f"{at(1)},Alder,PM2.5,5", f"{at(2)},Alder,PM2.5,6")
    stream_ingest.run(spark, str(inbox), str(output))
    readings_dir = output / "readings"
    committed_file = max(
        list_part_files(readings_dir), key=lambda path: path.stat().st_size
    )
    shutil.copy(committed_file, readings_dir / "part-copy.csv")
    (readings_dir / "part-cut.csv").write_text(committed_file.read_text()[:-5])

    assert stream_ingest.run(spark, str(inbox), str(output)).count() == 1
    assert (
        compaction.run(
            spark, str(readings_dir), str(output / "compact"), "folder"
        ).count()
        == 1
    )
    audit_df = audit_uncommitted(read_output_folder(spark, str(readings_dir)))
    assert_rows_equal(audit_df.drop("file_id"), [(1, 0, "redundant"), (1, 1, "orphan")])


def test_running_stream_accepts_any_single_text_column(spark, inbox, output):
    stream = ingest(
        spark.readStream.text(str(inbox)), str(output), "parquet", watermark_minutes=0
    )
    query = stream.start()
    try:
        deliver(inbox, f"{at(1)},,temperature,-3", f"{at(1)},,temperature,-2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(stream.result(), [(at(1), None, None, -2, None)])


@pytest.mark.parametrize("view", get_args(live_view.View))
def test_live_views_are_idempotent_on_batch_retry(spark, inbox, output, odd_dir, view):
    def refresh_view():
        return live_view.run(
            spark, view, str(inbox), str(output), table_path(odd_dir, "readings")
        )

    rising_lines = (f"{at(hour)},Alder,PM2.5,{99 + hour}" for hour in (0, 1, 2, 2, 3))
    deliver(inbox, *rising_lines, f"{at(0)},Birch,humidity,50")
    rows_before_retry = to_tuples(refresh_view())
    delete_last_commit(output / view / "checkpoint")
    assert rows_before_retry
    assert_rows_equal(refresh_view(), rows_before_retry)


def test_spike_alerts_are_deduplicated_after_batch_retry(spark, inbox, output):
    def refresh_view():
        return live_view.run(spark, "spike-alerts", str(inbox), str(output))

    deliver(inbox, *[f"{at(1)},Alder,PM2.5,120"] * 3)
    refresh_view()
    delete_last_commit(output / "spike-alerts" / "checkpoint")
    deliver(inbox, f"{at(2)}+01:00,Alder,PM2.5,1.2e2", f"{at(1)},Alder,PM2.5,121")
    assert_rows_equal(refresh_view(), [(at(1), "Alder", 120), (at(1), "Alder", 121)])


def test_late_lines_are_retained_for_backfill(spark, inbox, output):
    late_line = f"{at(5, minutes=-10)},Alder,PM2.5,1"
    for lines in (
        [f"{at(5)},Alder,PM2.5,2"],
        [late_line, f"{at(5, minutes=-9)},Alder,PM2.5,3", "junk"],
    ):
        deliver(inbox, *lines)
        report_df = live_view.run(spark, "late-lines", str(inbox), str(output))
    assert_rows_equal(
        report_df, [(0, None, 1, 0, 0, 1), (1, at(5, minutes=-10), 3, 1, 1, 1)]
    )
    late_line_table = get_late_line_table(
        stream_lines(spark, str(inbox)), str(output / "late-lines")
    )
    assert_rows_equal(late_line_table.read_all(), [[late_line]])


def test_live_cleaning_reuses_initial_statistics(
    spark, inbox, output, odd_dir, sample_dir
):
    for data_dir in (odd_dir, sample_dir):
        deliver(inbox, f"{at(1)},Alder,PM2.5,")
        history_path = table_path(data_dir, "readings")
        cleaned_df = live_view.run(
            spark, "cleaned-lines", str(inbox), str(output), history_path
        )
    first_row, second_row = to_tuples(cleaned_df)
    assert first_row == second_row


def test_files_are_ingested_exactly_once_when_archiving_is_interrupted(
    spark, inbox, output
):
    processed_dir = output / "processed"

    def run_handoff():
        return file_handoff.run(
            spark, str(inbox), str(processed_dir), str(output), files_per_batch=3
        )

    (inbox / "a b%.csv").write_text(f"{at(1)},Alder\n\njunk\n")
    (inbox / "blank.csv").write_text(" \n")
    run_handoff()
    (processed_dir / "blank.csv").rename(inbox / "blank.csv")
    delete_last_commit(output / "checkpoint")
    (inbox / "later.csv").write_text(f"{at(2)}\n")

    assert_rows_equal(
        run_handoff().drop("source_file"), [(2, 1, at(1), at(1)), (1, 0, at(2), at(2))]
    )
    assert not list(inbox.iterdir())
    assert {path.name for path in processed_dir.iterdir()} == {
        "a b%.csv",
        "blank.csv",
        "later.csv",
    }
    assert (
        VersionedTable(spark, str(output / "raw_lines"), RAW_LINES_SCHEMA)
        .read_all()
        .count()
        == 3
    )


def test_restore_files_limits_top_level_directories_for_parallel_listing(
    spark, frame, tmp_path
):
    rows = [(number % 100, f"line {number} \u00e4") for number in range(300)]
    restore_files(frame(rows, "file_no bigint, line string"), str(tmp_path / "pending"))
    assert (
        len(list((tmp_path / "pending").iterdir()))
        <= spark.sparkContext.defaultParallelism
    )
    restored_rows = (
        (int(path.parent.name.removeprefix("file_no=")), line)
        for path in (tmp_path / "pending").rglob("part-*")
        for line in path.read_text(encoding="utf-8").splitlines()
    )
    assert sorted(restored_rows) == sorted(rows)


def backdate_file(path: Path, days: float) -> None:
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


@pytest.mark.parametrize("files_per_batch", [None, 1, 10])
def test_prepared_files_are_ingested_without_data_loss(
    spark, frame, inbox, output, files_per_batch
):
    readings = [(at(hour), "Alder", float(hour), 2.0, 3.0) for hour in range(12)]
    write_line_files(frame(readings), str(inbox), lines_per_file=4)
    for index, path in enumerate(sorted(inbox.rglob("part-*"))):
        backdate_file(path, days=10 * index)
    ingested_df = stream_ingest.run(
        spark, str(inbox), str(output), files_per_batch=files_per_batch
    )
    assert_rows_equal(ingested_df, readings[:-1])


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_backlog_is_written_in_event_time_order_across_batches(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = stations.stream_backlog_job(spark, data_dir)
    assert_matches_sql(
        result_df.drop("written_in"), stations.STATION_READINGS_SQL, data_dir
    )
    batches = [
        batch for _, batch in sorted(to_tuples(result_df.select("ts", "written_in")))
    ]
    assert batches == sorted(batches) and (
        tables == "empty_dir" or len(set(batches)) >= 3
    )


def test_backlog_resumes_without_skipping_or_duplicating_files(spark, inbox, output):
    def refresh_view(files_per_batch: int | None = 2):
        paths = str(inbox), str(output)
        return live_view.run(spark, "readings", *paths, files_per_batch=files_per_batch)

    for _ in range(2):
        for _ in range(3):
            deliver(inbox, f"{at(1)},Alder,PM2.5,5")
        refresh_view()
        delete_last_commit(output / "readings" / "checkpoint")
    assert_rows_equal(refresh_view().select("line_count"), [[6]])
    with pytest.raises(ValueError, match="gain or lose a limit"):
        refresh_view(None)


def read_queued_names(queue_dir: Path) -> list[list[str]]:
    manifests = sorted(queue_dir.glob("[0-9]*"), key=lambda path: path.stat().st_mtime)
    return [
        list(map(unquote_plus, path.read_text().splitlines())) for path in manifests
    ]


@pytest.mark.usefixtures("thin_slices")
def test_executors_write_backlog_manifests_in_filename_order(
    spark, inbox, output, monkeypatch
):
    names = sorted(f"{n} é+%.csv" for n in range(300))
    for name in names:
        (inbox / name).touch()
    monkeypatch.setattr(type(spark.range(0)), "toLocalIterator", None)
    monkeypatch.setattr(FileSystemClient, "write_text", None)
    backlog = Backlog(spark, str(inbox), str(output), files_per_batch=7)
    for _ in range(2):
        backlog.enqueue()
        assert read_queued_names(output) == [names[n : n + 7] for n in range(0, 300, 7)]
    assert not any((output / "_drafts").iterdir())


def test_enqueue_recovers_from_failure_between_manifests(
    spark, inbox, output, monkeypatch
):
    def fail_after_first_move(
        fs: FileSystemClient, source: str, target: str, move=FileSystemClient.move
    ) -> None:
        if read_queued_names(output):
            raise OSError("stopped")
        move(fs, source, target)

    for name in "abcde":
        (inbox / name).touch()
    backlog = Backlog(spark, str(inbox), str(output), files_per_batch=2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystemClient, "move", fail_after_first_move)
        backlog.enqueue()
    backlog.enqueue()
    assert read_queued_names(output) == [["a", "b"], ["c", "d"], ["e"]]


def test_running_backlog_discovers_new_files(spark, inbox, output):
    paths = str(inbox), str(output / "processed"), str(output)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(file_handoff.run, spark, *paths, every="1 second")
        for name in ("first.csv", "second.csv"):
            (inbox / name).touch()
            while (inbox / name).exists() and not future.done():
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert (
        future.result().isEmpty() and len(list((output / "processed").iterdir())) == 2
    )


def test_backdated_and_empty_files_are_processed_after_newer_files(
    spark, inbox, output
):
    def ingest_and_archive():
        stream_ingest.run(
            spark, str(inbox), str(output / "ingest"), watermark_minutes=0
        )
        return file_handoff.run(
            spark, str(inbox), str(output / "processed"), str(output)
        )

    (inbox / "new.csv").write_text(f"{at(1)},Alder,PM2.5,5\n")
    ingest_and_archive()
    for name, text in {
        "month-old.csv": f"{at(2)},Alder,PM2.5,6\n",
        "empty.csv": "",
    }.items():
        (inbox / name).write_text(text)
        backdate_file(inbox / name, days=31)
    assert_rows_equal(ingest_and_archive().select("last_ts"), [[at(1)], [at(2)]])
    assert len(read_csv_records(output / "ingest" / "readings")) == 2
    assert not list(inbox.iterdir())


def test_late_line_report_matches_ingestion_for_consecutive_batches(
    spark, inbox, output
):
    for hour in (12, 9, 14):
        deliver(inbox, f"{at(hour)},Alder,PM2.5,{hour}")
    written_df = stream_ingest.run(spark, str(inbox), str(output), files_per_batch=1)
    report_df = live_view.run(
        spark, "late-lines", str(inbox), str(output), files_per_batch=1
    )
    assert_rows_equal(written_df.select("ts"), [[at(12)]])
    assert_rows_equal(
        report_df.select("delivery", "late_count"), [(0, 0), (1, 1), (2, 0)]
    )


@pytest.mark.parametrize("year", [2024, 1960])
def test_watermark_boundaries_have_microsecond_precision(spark, inbox, output, year):
    def make_ts(minutes: int, microseconds: int = 500) -> datetime.datetime:
        return at(minutes=minutes, microseconds=microseconds).replace(year=year)

    deliver(inbox, f"{make_ts(10)},early,PM2.5,1")
    deliver(
        inbox, f"{make_ts(0)},late,PM2.5,1", f"{make_ts(0, 501)},just in time,PM2.5,1"
    )
    deliver(
        inbox,
        f"{make_ts(20)},due,PM2.5,1",
        f"{make_ts(20, 501)},open,PM2.5,1",
        str(make_ts(30)),
    )
    written_df = stream_ingest.run(spark, str(inbox), str(output), files_per_batch=1)
    assert_rows_equal(
        written_df.select("region"), [["early"], ["just in time"], ["due"]]
    )


def test_replay_with_restarts_records_delivery_that_emitted_each_reading(frame, output):
    hours = {1: (0, 1), 2: (1,), 5: (3,)}
    lines = [
        (0, delivery, 0, f"{at(h)},Alder,PM2.5,1")
        for delivery in hours
        for h in hours[delivery]
    ]
    feed = FeedReplay(frame(lines, schemas.SENSOR_LINES_SCHEMA))
    written_df = feed.run_with_restarts(ingest(feed.lines, str(output)))
    assert_rows_equal(
        written_df.select("ts", "written_after"), [(at(0), 1), (at(1), 5)]
    )


def test_large_single_partition_delivery_is_parsed_in_parallel(spark):
    columns = (
        "id AS line_id",
        "1 AS delivery",
        "id AS file_no",
        "sha2(string(id), 512) AS line",
    )
    input_df = spark.range(0, 120_000, 1, 1).selectExpr(*columns)

    def record_partition_ids(lines_df, output_dir):
        tasks_df = lines_df.selectExpr("line_id", "spark_partition_id() AS task")
        return append_to_files(
            tasks_df, f"{output_dir}/tasks", f"{output_dir}/checkpoint"
        )

    sizes = dict(
        to_tuples(replay(input_df, record_partition_ids).groupBy("task").count())
    ).values()
    assert sum(sizes) == 120_000 and max(sizes) < 60_000
