"""Tests that category shares count every row, since the dashboard's row count derives from them."""

import math

import pytest

from airloom import schemas
from airloom.jobs import dashboard_export
from tests.comparison import at
from tests.folders import list_part_files

FEATURES_SCHEMA = f"{schemas.READINGS_SCHEMA}, pm2_5_lag1 double"
# A duplicate row, null keys, and values that fall outside every AQI category.
EDGE_CASE_ROWS = [
    *[(at(0), "Alder", 50.0, 1.0, 2.0, 0.0)] * 2,
    (at(1), None, 100.0, None, None, 50.0),
    (None, "", 100.5, 3.0, 1.0, 100.0),
    *[
        (at(2), "Alder", value, 2.0, 2.0, None)
        for value in (None, math.nan, math.inf, -math.inf)
    ],
]
EXPECTED_CATEGORY_SHARES = [
    ("Good", "2", "0.25"),
    ("Moderate", "1", "0.125"),
    ("Unhealthy", "1", "0.125"),
    ("Unknown", "4", "0.5"),
]


@pytest.mark.parametrize("max_plain_rows", [0, len(EDGE_CASE_ROWS)])
def test_writing_category_shares_does_not_rescan_input(
    frame, tmp_path, monkeypatch, max_plain_rows
):
    outputs = {}
    monkeypatch.setattr(
        dashboard_export, "write_tables", lambda tables, *_: outputs.update(tables)
    )
    dashboard_export.export(
        frame(EDGE_CASE_ROWS, FEATURES_SCHEMA),
        None,
        str(tmp_path),
        "csv",
        max_plain_rows,
    )
    assert (
        outputs["series"].inputFiles() and not outputs["category_shares"].inputFiles()
    )


@pytest.mark.parametrize(
    ("rows", "max_plain_rows", "suffix", "shares"),
    [
        (EDGE_CASE_ROWS, len(EDGE_CASE_ROWS), ".csv", EXPECTED_CATEGORY_SHARES),
        (EDGE_CASE_ROWS, len(EDGE_CASE_ROWS) - 1, ".gz", EXPECTED_CATEGORY_SHARES),
        ([], 0, ".csv", []),
    ],
    ids=["at the limit", "over the limit", "empty"],
)
def test_edge_case_rows_count_toward_shares_and_compression_threshold(
    spark, frame, tmp_path, rows, max_plain_rows, suffix, shares
):
    dashboard_export.export(
        frame(rows, FEATURES_SCHEMA), None, str(tmp_path), "csv", max_plain_rows
    )
    (part_file,) = list_part_files(tmp_path / "category_shares")
    header, *records = map(tuple, spark.read.csv(str(part_file)).collect())
    assert header == ("aqi_category", "reading_count", "share")
    assert part_file.suffix == suffix and sorted(records) == shares
