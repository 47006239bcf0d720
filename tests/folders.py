"""Helpers that write to and inspect directories without Spark, as an external process would."""

import csv
from pathlib import Path


def list_part_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("part-*"))


def read_csv_records(directory: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV part files in file name order."""
    records = []
    for path in list_part_files(directory):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def deliver(source_dir: Path, *lines: str) -> None:
    """Atomically add a file containing the lines to a stream's source directory."""
    temp_file = source_dir.with_name("draft")
    temp_file.write_text("\n".join(lines), encoding="utf-8")
    temp_file.rename(source_dir / f"{len(list(source_dir.iterdir())):04}.csv")


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").glob("*")
        if path.name.isdigit()
    )
    for path in (checkpoint / "commits").iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()
