"""Vectorized tokenization of text batches into hashed words."""

import unicodedata
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airloom.llm.arrays import (
    GOLDEN_RATIO_64,
    ByteReader,
    mark_run_starts,
    mix,
    counts_to_offsets,
    repeat_indices,
    concat_ranges,
)
from airloom.llm.batches import to_utf8_buffers

# (first code point, script) pairs based on Unicode blocks. Each range ends where the next begins.
_SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0780, "Other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "Other"),
    (0x1780, "Khmer"),
    (0x1800, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3400, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xF900, "Han"),
    (0xFB00, "Latin"),
    (0xFB1D, "Hebrew"),
    (0xFB50, "Arabic"),
    (0xFE00, "Other"),
    (0xFE70, "Arabic"),
    (0xFF00, "Latin"),
    (0xFF66, "Kana"),
    (0xFFA0, "Other"),
    (0x20000, "Han"),
)
SCRIPTS = ("Separator", "Digit", *dict.fromkeys(script for _, script in _SCRIPT_RANGES))
DIGIT = SCRIPTS.index("Digit")
_IS_UNSPACED_SCRIPT = np.isin(
    SCRIPTS, ("Thai", "Lao", "Myanmar", "Khmer", "Kana", "Han")
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Positions index into the concatenated symbols."""

    symbols: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    hashes: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return repeat_indices(self.counts)

    def take(self, selection: np.ndarray) -> "Words":
        columns = (self.starts, self.lengths, self.scripts, self.hashes)
        return Words(
            self.symbols, self.text_offsets, *(column[selection] for column in columns)
        )

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash each word's first ``prefix_length`` symbols, or the whole word if it is shorter."""
        itemsize = self.symbols.itemsize
        sizes = np.minimum(self.lengths, prefix_length)
        return _hash_ranges(
            self.symbols.view(np.uint8), self.starts * itemsize, sizes * itemsize
        )

    def vocabulary(self) -> tuple["Words", np.ndarray]:
        """Return one occurrence of every distinct word, and each word's vocabulary index."""
        encoded = pa.array(self.hashes).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy().astype(np.int64)
        occurrence_idx = np.empty(len(encoded.dictionary), np.int64)
        occurrence_idx[vocab_ids] = np.arange(len(vocab_ids))
        return self.take(occurrence_idx), vocab_ids


def _hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    reader = ByteReader(data)
    hashes = mix(reader.read(starts, sizes)) + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    long_idx = np.flatnonzero(sizes > 8)
    chunk_counts = (sizes[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    tail_chunks = reader.read(starts[word_idx] + offsets, sizes[word_idx] - offsets)
    np.add.at(
        hashes, word_idx, mix(tail_chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return hashes


def _split_words(
    symbols: np.ndarray,
    offsets: np.ndarray,
    scripts: np.ndarray,
    is_boundary: np.ndarray,
) -> Words:
    is_boundary[offsets[offsets < len(is_boundary)]] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(scripts[boundaries] > 0)
    starts = boundaries[word_idx]
    lengths = np.diff(boundaries, append=len(symbols))[word_idx]
    itemsize = symbols.itemsize
    hashes = _hash_ranges(symbols.view(np.uint8), starts * itemsize, lengths * itemsize)
    return Words(symbols, offsets, starts, lengths, scripts[starts], hashes)


def tokenize_by_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase ASCII letters. Symbols are bytes."""
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    is_non_whitespace = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return _split_words(
        data, offsets, is_non_whitespace, mark_run_starts(is_non_whitespace)
    )


def _get_script_index(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category not in "LM":
        return DIGIT if category == "N" else 0
    range_idx = (
        bisect_right(_SCRIPT_RANGES, ord(character), key=lambda entry: entry[0]) - 1
    )
    return SCRIPTS.index(_SCRIPT_RANGES[range_idx][1])


def tokenize_by_script(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of digits or same-script letters. Symbols are code points.

    In scripts that are written without spaces, every character is a word.
    """
    content = to_utf8_buffers(texts)[0].tobytes().decode()
    code_points = np.frombuffer(content.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points, minlength=1)
    script_lookup = np.zeros(len(counts), np.uint8)
    lower_lookup = np.zeros(len(counts), np.uint16)
    for code_point in np.flatnonzero(counts).tolist():
        script_lookup[code_point] = _get_script_index(chr(code_point))
        lower_lookup[code_point] = ord(chr(code_point).lower()[0]) & 0xFFFF
    scripts = script_lookup.take(code_points)
    is_boundary = mark_run_starts(scripts)
    if _IS_UNSPACED_SCRIPT[script_lookup].any():
        is_boundary |= _IS_UNSPACED_SCRIPT[scripts]
    offsets = counts_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    return _split_words(lower_lookup.take(code_points), offsets, scripts, is_boundary)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive words."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_ngrams]
    return mix(combined)
