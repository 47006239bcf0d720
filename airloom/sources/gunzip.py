"""Decompress gzip payloads on executors, since Spark has no built-in function for this.

This module is serialized with the task, so it must not import the rest of the package.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

BLOCK_BYTES = 8 << 20


def iter_body_blocks(
    payload: bytes | None, block_bytes: int = BLOCK_BYTES
) -> Iterator[str | None]:
    """Yield the decompressed text, without its header, as one or more blocks of complete lines.

    The checksum is in the gzip trailer, so corruption may be detected only after blocks have been
    yielded. The final block is then None, and the caller must discard the preceding blocks.
    """
    if not payload:
        yield None
        return
    try:
        with gzip.open(io.BytesIO(payload)) as gzip_file:
            gzip_file.readline()
            while True:
                block = gzip_file.read(block_bytes) + gzip_file.readline()
                is_last = not gzip_file.peek(1)
                yield block.decode("utf-8", errors="replace")
                if is_last:
                    return
    except (OSError, EOFError, zlib.error):
        yield None


def unpack_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Decompress ``payload`` into ``block_no`` and ``text``, buffering only a few blocks at a time."""
    for batch in batches:
        buffer, buffer_size = [], 0
        for row_index, payload in enumerate(batch["payload"]):
            for block_no, text in enumerate(
                iter_body_blocks(payload.as_py(), block_bytes)
            ):
                buffer.append((row_index, block_no, text))
                buffer_size += len(text or "")
                if buffer_size >= block_bytes:
                    yield _replace_payload_with_blocks(batch, buffer)
                    buffer, buffer_size = [], 0
        if buffer:
            yield _replace_payload_with_blocks(batch, buffer)


def _replace_payload_with_blocks(
    batch: pa.RecordBatch, blocks: list[tuple]
) -> pa.RecordBatch:
    row_indices, block_numbers, texts = zip(*blocks)
    return (
        batch.drop_columns("payload")
        .take(list(row_indices))
        .append_column("block_no", pa.array(block_numbers, pa.int32()))
        .append_column("text", pa.array(texts, pa.string()))
    )
