"""Tests for the archive jobs. All payloads, including the corrupt ones, are synthetic."""

import datetime
import gzip
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from airloom.jobs import archive_backfill, archive_fetch, archive_sync
from airloom.plans import archive
from airloom.sources import gunzip
from airloom.sources.archive import DecompressedObjects
from airloom.sources.tables import table_path
from tests import odd_tables
from tests.comparison import assert_rows_equal, to_tuples, run_sql
from tests.folders import read_csv_records
from tests.odd_tables import VALID_PAYLOAD, object_key, packed

HEADER = "country,location_id,start_year,end_year"
NEW_YEAR = datetime.datetime(2020, 12, 31, 22)
JUNE = datetime.datetime(2021, 6, 1)
EXPECTED_INGESTED_ROWS = [
    *(
        (object_key("1", 2021, filename), "1", 2021, NEW_YEAR, "Café", metric, value)
        for filename in ("a.csv.gz", "again/a.csv.gz")
        for metric, value in (("PM2.5", 120), ("humidity", 40))
    ),
    (object_key("10", 2021, "b.csv.gz"), "10", 2021, None, None, "PM2.5", 5),
    (object_key("10", 2021, "b.csv.gz"), "10", 2021, JUNE, None, "PM2.5", 8),
]


@pytest.fixture
def tables(odd_dir) -> tuple[str, str]:
    return table_path(odd_dir, "location_manifest"), table_path(
        odd_dir, "archive_objects"
    )


def test_fetch_is_idempotent_and_reports_skipped_inputs(spark, tables, tmp_path):
    archive_fetch.run(spark, *tables, str(tmp_path))
    assert_rows_equal(
        archive_fetch.run(spark, *tables, str(tmp_path)), EXPECTED_INGESTED_ROWS
    )

    skip_counts = Counter(
        row["reason"] for row in read_csv_records(tmp_path / "skipped_manifest_rows")
    )
    assert skip_counts == {"reversed_years": 1, "bad_year": 3, "no_location": 2}
    empty_prefixes = {
        row["prefix"] for row in read_csv_records(tmp_path / "empty_prefixes")
    }
    assert empty_prefixes == {object_key("1", 2020, ""), object_key("007", 999, "")}
    corrupt_files = {
        Path(row["object_key"]).name
        for row in read_csv_records(tmp_path / "damaged_objects")
    }
    assert corrupt_files == {"cut.csv.gz", "plain.csv.gz", "empty.csv.gz"}


@pytest.fixture
def bucket(tmp_path) -> Path:
    """Write the edge-case archive to a directory, with an unreadable file under location 2."""
    for key, payload in odd_tables.TABLES["archive_objects"]:
        path = tmp_path / "bucket" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(payload)
    (tmp_path / "bucket" / object_key("2", 2021, "trap.csv.gz")).symlink_to(
        "/proc/self/mem"
    )
    return tmp_path / "bucket"


def run_with_folder_layout(job, spark, bucket: Path, *manifest_lines: str):
    manifest_path = bucket.with_name("manifest.csv")
    manifest_path.write_bytes("\r\n".join(manifest_lines).encode())
    return job.run(
        spark,
        str(manifest_path),
        str(bucket),
        str(bucket.with_name("out")),
        "csv",
        "folder",
    )


@pytest.mark.parametrize(
    "manifest",
    [
        (HEADER, "A,1,2020,2022", "B,10,2021,2021"),
        (
            "note, end_year,start_year,country,location_id",
            "x,2022,2020,A,1",
            ",2021,2021,B,10",
        ),
    ],
    ids=["usual columns", "other columns"],
)
def test_fetch_from_directory_with_csv_manifest(spark, bucket, manifest):
    assert_rows_equal(
        run_with_folder_layout(archive_fetch, spark, bucket, *manifest),
        EXPECTED_INGESTED_ROWS,
    )
    corrupt_objects = read_csv_records(bucket.with_name("out") / "damaged_objects")
    corrupt_files = {Path(row["object_key"]).name for row in corrupt_objects}
    assert corrupt_files == {"cut.csv.gz", "plain.csv.gz", "empty.csv.gz"}


def test_unreadable_file_raises_when_its_prefix_is_requested(spark, bucket):
    with pytest.raises(PythonException, match="OSError"):
        run_with_folder_layout(archive_fetch, spark, bucket, HEADER, "A,2,2021,2021")


def test_manifest_missing_required_column_raises(spark, bucket):
    with pytest.raises(ValueError, match="lacks the columns end_year"):
        run_with_folder_layout(
            archive_sync, spark, bucket, "country,location_id,start_year", "A,1,2021"
        )


def test_sync_reads_only_new_objects_and_preserves_ingested_rows(spark, bucket):
    run_with_folder_layout(archive_sync, spark, bucket, HEADER, "B,10,2021,2021")
    (bucket / object_key("10", 2021, "b.csv.gz")).write_bytes(b"spoilt after it landed")
    for _ in range(2):
        ledger_df = run_with_folder_layout(
            archive_sync, spark, bucket, HEADER, "A,1,2021,2021"
        )
    assert_rows_equal(
        ledger_df.drop("object_key", "year"),
        [
            ("10", 1, "landed", 0, None, None),
            ("10", 1, "landed", 2, JUNE, JUNE),
            *[("1", 2, "landed", 2, NEW_YEAR, NEW_YEAR)] * 2,
            ("1", 2, "damaged", 0, None, None),
        ],
    )
    landing_df = spark.read.parquet(str(bucket.with_name("out") / "landing"))
    assert_rows_equal(landing_df.drop("version"), EXPECTED_INGESTED_ROWS)


def test_backfill_has_one_reading_per_timestamp_and_region(spark, tables, tmp_path):
    assert_rows_equal(
        archive_backfill.run(spark, *tables, str(tmp_path)),
        [
            (NEW_YEAR, "Café", 120, None, 40, NEW_YEAR.date()),
            (JUNE, None, 8, None, None, JUNE.date()),
        ],
    )


def test_coverage_report(spark, odd_dir):
    def sum_payload_bytes(location_id: str, year: int) -> int:
        objects = odd_tables.TABLES["archive_objects"]
        prefix = object_key(location_id, year, "")
        return sum(len(payload) for key, payload in objects if key.startswith(prefix))

    assert_rows_equal(
        archive.archive_coverage_report(spark, odd_dir),
        [
            ("1", 2020, 0, 0, 0, 0, 0),
            ("1", 2021, 4, sum_payload_bytes("1", 2021), 3, 1, 4),
            ("1", 2022, 2, sum_payload_bytes("1", 2022), 2, 2, 0),
            ("10", 2021, 2, sum_payload_bytes("10", 2021), 2, 0, 2),
            ("007", 999, 0, 0, 0, 0, 0),
        ],
    )


def test_location_is_counted_for_each_country_that_lists_it(spark, odd_dir):
    assert_rows_equal(
        archive.archive_country_summary(spark, odd_dir),
        [
            ("Arvenia", 2020, 1, 0, 0, 0, None),
            ("Arvenia", 2021, 1, 1, 2, 2, 120),
            ("arvenia", 2021, 1, 1, 2, 2, 120),
            ("arvenia", 2022, 1, 0, 0, 0, None),
            (None, 2021, 1, 1, 1, 0, 8),
            ("Borovia", 999, 1, 0, 0, 0, None),
        ],
    )


def test_sample_archive_row_counts_match_stdlib_gzip(spark, sample_dir):
    prefixes = tuple(
        run_sql(archive.MANIFEST_PREFIXES_SQL, sample_dir)["prefix"].to_pylist()
    )
    expected = Counter()
    for key, payload in to_tuples(
        pq.read_table(table_path(sample_dir, "archive_objects"))
    ):
        if key.startswith(prefixes) and key.endswith(".csv.gz"):
            try:
                expected.update(
                    key for line in gzip.decompress(payload).splitlines()[1:] if line
                )
            except (OSError, EOFError, zlib.error):
                continue
    counts_df = (
        archive.archive_fetch_job(spark, sample_dir).groupBy("object_key").count()
    )
    assert expected
    assert_rows_equal(counts_df, expected.items())


def test_backfill_of_empty_archive_returns_no_rows(spark, empty_dir):
    assert archive.archive_backfill_readings(spark, empty_dir).isEmpty()


def test_large_payloads_decompress_in_line_aligned_blocks():
    lines = [f"{i},Café" for i in range(200)]
    blocks = list(gunzip.iter_body_blocks(packed(*lines), block_bytes=64))
    assert len(blocks) > 10
    assert [line for block in blocks for line in block.splitlines()] == lines


def test_reads_all_gzip_members():
    assert list(gunzip.iter_body_blocks(packed("one", "") + gzip.compress(b"two"))) == [
        "one\ntwo"
    ]


def test_corrupt_payloads_emit_no_lines(frame):
    corrupt_payloads = {
        "empty": b"",
        "not gzip": b"text",
        "cut": VALID_PAYLOAD[:-1],
        "wrong checksum": VALID_PAYLOAD[:-8] + bytes(8),
        "trailing junk": VALID_PAYLOAD + b"junk",
    }
    objects = [
        (key, "1", 2021, data)
        for key, data in [*corrupt_payloads.items(), ("sound", VALID_PAYLOAD)]
    ]
    schema = "object_key string, location_id string, year int, payload binary"
    decompressed = DecompressedObjects(frame(objects, schema), block_bytes=8)
    assert_rows_equal(decompressed.lines().select("object_key"), [["sound"]] * 2)
    assert_rows_equal(
        decompressed.damaged().select("object_key"), [[key] for key in corrupt_payloads]
    )
