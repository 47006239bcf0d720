"""Read and write web archives (WARC 1.1) compressed with a Zstandard dictionary.

Files follow the IIPC's "Zstandard Compression for WARC Files": a skippable frame holds the
dictionary, and every record is a separate frame. This allows random access to a record by offset,
while the dictionary makes up for the poor compression ratio of small frames. Each task writes one
file and trains its dictionary on that file's first records.
"""

import base64
import datetime
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airloom.llm.batches import CHUNK_BYTES, Columns, map_batches, iter_chunks
from airloom.llm.documents import id_column
from airloom.storage import FileSystemClient, materialize
from airloom.task_files import Folder

SUFFIX = ".warc.zst"
DICTIONARY_BYTES = 112_640
TRAINING_BYTES = 4 << 20

_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 14
_TEMP_FILE_TEMPLATE = ".{}.open"
_PLACEHOLDER_URL = "about:blank"
_INDEX_SCHEMA = "page_id long, url string, record_type string, file string, offset long, length long"
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string,"
    " payload_digest string, payload binary"
)


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so that the URL cannot break a header."""
    return (
        regex.sub(r"[\s\p{Cc}]", lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URL
    )


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["record_type"] == "revisit"
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["original_record"],
            "WARC-Refers-To-Target-URI": _escape_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return _serialize_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: airloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    samples = [record[:DICTIONARY_BYTES] for record in records]
    dict_size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 32))
    # Repeat the samples, because training fails if there are too few.
    samples *= -(-16 // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _write_file(
    uri: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = (
        page for chunk in iter_chunks(batches, "payload") for page in chunk.to_pylist()
    )
    records = (
        (
            _build_page_record(page, date),
            page["page_id"],
            page["url"],
            page["record_type"],
        )
        for page in pages
    )
    buffer, buffered_bytes = [], 0
    while buffered_bytes < TRAINING_BYTES and (entry := next(records, None)):
        buffer.append(entry)
        buffered_bytes += len(entry[0])
    if not buffer:
        return
    dictionary = _train_dictionary([record for record, *_ in buffer], level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)

    folder = Folder(uri)
    file_name = f"pages-{uuid.uuid4()}{SUFFIX}"
    temp_path = folder.path(_TEMP_FILE_TEMPLATE.format(file_name))
    with folder.system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(
            _DICTIONARY_FRAME_MAGIC
            + struct.pack("<I", len(compressed_dict))
            + compressed_dict
        )
        file.write(compressor.compress(_build_warcinfo_record(file_name, date)))
        index_rows = (
            (*metadata, file_name, file.tell(), file.write(compressor.compress(record)))
            for record, *metadata in chain(buffer, records)
        )
        yield from (
            list(zip(*index_batch)) for index_batch in batched(index_rows, 10_000)
        )


def _commit_files(uri: str, indexed: Iterator[Row]) -> None:
    """Rename indexed temp files. Those of failed or duplicate task attempts stay hidden."""
    folder = Folder(uri)
    for (file_name,) in indexed:
        if not folder.has(file_name):
            folder.system.move(
                folder.path(_TEMP_FILE_TEMPLATE.format(file_name)),
                folder.path(file_name),
            )


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID from a page's id, URL and payload, so revisits can recompute it."""
    digest = F.md5(F.to_json(F.array(page_id.cast("string"), url, F.hex("digest"))))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Identify revisits and their original records by comparing payload digests only."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.struct(id_column("page_id"), F.make_valid_utf8("url").alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    digests = pages.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    digests = materialize(digests, "payload-digests")
    original = F.max("page").alias("original")
    originals = digests.groupBy("digest").agg(original, F.count("*").alias("n"))
    revisits = (
        digests.join(
            materialize(originals.filter(F.col("n") > 1).drop("n"), "originals"),
            "digest",
        )
        .filter(F.col("page") != F.col("original"))
        .distinct()
    )
    is_revisit = F.col("original").isNotNull()
    original_record_id = _record_id(F.col("original.page_id"), F.col("original.url"))
    return pages.join(
        materialize(revisits, "revisits"), ["digest", "page"], "left"
    ).select(
        "page.*",
        "payload",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page.page_id"), F.col("page.url")).alias("record_id"),
        F.when(is_revisit, original_record_id).alias("original_record"),
        F.col("original.url").alias("original_url"),
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    level: int = 3,
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to new files in ``output_dir`` and return their index.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the largest
    page_id (then URL; nulls sort lowest) is stored as a response, and the others as revisits of it.
    A null html is written as an empty payload, and a missing URL as about:blank. Duplicate rows
    produce duplicate records.

    The index has page_id, url, record_type, file, offset and length, and is also stored in
    ``output_dir/_index``. Raises ``FileExistsError`` without modifying the directory if it already
    contains archives.
    """
    spark = pages.sparkSession
    fs = FileSystemClient(spark, output_dir)
    if any(fs.find(output_dir, f"*{SUFFIX}")):
        raise FileExistsError(f"{output_dir} already holds archives")
    fs.make_folder(output_dir)
    timestamp = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    write_fn = partial(
        _write_file, fs.uri(output_dir), f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", level
    )
    index_rows = map_batches(
        _plan_records(pages, min_revisit_bytes), write_fn, _INDEX_SCHEMA
    )
    index_rows.write.parquet(f"{output_dir}/_index/pages")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_dir}/_index/pages")
    index.select("file").distinct().foreachPartition(
        partial(_commit_files, fs.uri(output_dir))
    )
    return index


def open_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the dictionary frame, if any, and seek to the first record."""
    if file.read(4) != _DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dict_data = file.read(*struct.unpack("<I", file.read(4)))
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = zstandard.ZstdDecompressor().decompressobj().decompress(dict_data)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _decompress_frames(file: BinaryIO) -> Iterator[bytes]:
    decompressor = open_decompressor(file)
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError("a frame is cut off")
            chunks.append(frame_decoder.decompress(buffer))
        buffer = frame_decoder.unused_data
        yield b"".join(chunks)


def _parse_records(file: BinaryIO) -> Iterator[tuple]:
    for frame in filter(None, _decompress_frames(file)):
        header, _, body = frame.partition(b"\r\n\r\n")
        version, *lines = header.decode(errors="replace").split("\r\n")
        split_lines = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in split_lines}
        block = body[:-4]
        if not version.startswith("WARC/") or str(len(block)) != fields.get(
            "content-length"
        ):
            raise ValueError("a frame does not hold one whole record")
        record_type = fields["warc-type"]
        expected_digest = fields.get("warc-payload-digest", "")
        if record_type not in ("response", "revisit"):
            continue
        payload = block.partition(b"\r\n\r\n")[2] if record_type == "response" else None
        digest = (
            expected_digest.removeprefix("sha1:")
            if payload is None
            else _sha1_base32(payload)
        )
        if expected_digest.startswith("sha1:") and expected_digest != f"sha1:{digest}":
            raise ValueError("a payload does not match its digest")
        page_id = fields.get("warc-page-id")
        url = fields.get("warc-target-uri")
        record_ids = fields["warc-record-id"], fields.get("warc-refers-to")
        yield (
            int(page_id) if page_id else None
        ), url, record_type, *record_ids, digest, payload


def _read_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    folder, buffer, size = Folder(uri), [], 0
    for file_name in (
        name for batch in batches for name in batch["file_name"].to_pylist()
    ):
        source = folder.system.open_input_file(folder.path(unquote(file_name)))
        try:
            with io.BufferedReader(source, CHUNK_BYTES) as file:
                for record in _parse_records(file):
                    buffer.append(record)
                    if (size := size + 256 + len(record[-1] or b"")) >= 8 * CHUNK_BYTES:
                        yield list(zip(*buffer))
                        buffer, size = [], 0
        except (ValueError, zstandard.ZstdError) as error:
            raise ValueError(f"{uri}/{file_name} is damaged: {error}") from error
    if buffer:
        yield list(zip(*buffer))


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records in ``input_dir``, streaming each archive in a task.

    The columns are page_id, url, record_type, record_id, refers_to_record, payload_digest (base32
    SHA-1) and payload, which is null for a revisit. A corrupt file raises an error with its path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    read_fn = partial(_read_files, FileSystemClient(spark, input_dir).uri(input_dir))
    return map_batches(files.select("_metadata.file_name"), read_fn, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit from its response, whose page_id becomes ``refers_to``."""
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    ).distinct()
    revisits = (
        records.filter(is_revisit)
        .drop(*columns)
        .join(originals, "refers_to_record", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the pages (page_id, url, html) written by ``write_archives``, including revisits."""
    records = resolve_revisits(read_records(spark, input_dir), "payload")
    return records.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )
