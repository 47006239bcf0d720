"""Tests for WARC archives: round trips and byte-level format compatibility."""

import base64
import datetime
import hashlib
import re
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from airloom.llm import queries, warc
from tests.comparison import assert_rows_equal, to_records
from tests.llm.corpus import PAGES_SCHEMA, prose, table, write_corpus

SITE_PAGES = [
    (n, f"http://a.example/{n}", f"{prose('frame', 300)}<p>{prose(n)}")
    for n in range(200)
]
# The last payload is crafted to look like the start of another record.
EDGE_CASE_PAGES = [
    (1, "http://a.example/é", "<p>twice 😀"),
    (7, "http://b.example/", "<p>twice 😀"),
    (2, None, None),
    (3, "http://c.example/a b\r\nWARC-Type: forged", ""),
    (4, "http://d.example/", "long " * 2_000_000),
    (-5, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
]


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "a b%")
    duplicates = [
        EDGE_CASE_PAGES[0],
        EDGE_CASE_PAGES[1],
        (None, *EDGE_CASE_PAGES[0][1:]),
    ]
    warc.write_archives(
        table(spark, EDGE_CASE_PAGES + duplicates, PAGES_SCHEMA), archive_dir
    )
    escaped = [
        (2, "about:blank", ""),
        (3, "http://c.example/a%20b%0D%0AWARC-Type:%20forged", ""),
    ]
    expected = [*EDGE_CASE_PAGES[:2], *escaped, *EDGE_CASE_PAGES[4:], *duplicates]
    assert_rows_equal(warc.read_pages(spark, archive_dir), expected)
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, SITE_PAGES, PAGES_SCHEMA), archive_dir)


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        original_id = {1: 7, 2: 3}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    data_dir = write_corpus(spark, tmp_path, pages=EDGE_CASE_PAGES)
    assert_rows_equal(queries.warc_round_trip(spark, data_dir), expected)


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    index_df = warc.write_archives(
        table(spark, EDGE_CASE_PAGES[:4], PAGES_SCHEMA), str(tmp_path), 1
    )
    assert_rows_equal(
        index_df.filter("record_type = 'revisit'").select("page_id"), [[1]]
    )


def test_each_record_is_a_zstd_frame_requiring_only_the_leading_dictionary(
    spark, tmp_path
):
    captured_at = datetime.datetime(2024, 3, 1, 12, tzinfo=datetime.UTC)
    pages_df = table(spark, SITE_PAGES, PAGES_SCHEMA).coalesce(1)
    index_df = warc.write_archives(pages_df, str(tmp_path), captured_at=captured_at)
    (path,) = tmp_path.glob("*.warc.zst")
    content = path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()

    size_without_dictionary = 0
    for entry in to_records(index_df):
        frame = content[entry["offset"] : entry["offset"] + entry["length"]]
        parameters = zstandard.get_frame_parameters(frame)
        assert parameters.has_checksum and parameters.dict_id == dictionary.dict_id()
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, _, body = record.decode().partition("\r\n\r\n")
        version, *lines = header.split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-03-01T12:00:00Z")
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        assert len(body) == int(fields["Content-Length"]) + 4
        assert body.endswith(f"\r\n\r\n{SITE_PAGES[entry['page_id']][2]}\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert len(content) < size_without_dictionary / 2


@pytest.mark.parametrize("lost_bytes", [1, 60])
def test_truncated_file_raises(spark, tmp_path, lost_bytes):
    warc.write_archives(
        table(spark, SITE_PAGES, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.zst")
    path.write_bytes(path.read_bytes()[:-lost_bytes])
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_records(spark, str(tmp_path)).count()
