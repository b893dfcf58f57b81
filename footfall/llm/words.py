"""Vectorized tokenization and 64-bit hashing of words and word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import counts_to_offsets, concat_ranges, mix64, to_utf8_buffer

SHINGLE_WORDS = 5

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# Byte translation tables that lowercase A-Z and map every separator to a space.
_WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

# Matches a character from a script written without spaces (kept) or a non-ASCII symbol (dropped).
_IDEOGRAPH_OR_SYMBOL_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{M}\p{N}\x00-\x7F]"
)


class Words(NamedTuple):
    """Tokenized texts: each word's start and byte length in `utf8`, and per-text word offsets."""

    utf8: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each full word."""
        sums = mix64(self._read(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = self._read(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            sums,
            word_indices,
            mix64(blocks + offsets.astype(np.uint64) * _GOLDEN_RATIO),
        )
        return mix64(sums)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes of the first `length` bytes (at most 8) of each word.

        Words shorter than `length` bytes are skipped.
        """
        word_indices = np.flatnonzero(self.lengths >= length)
        return word_indices, mix64(self._read(self.starts[word_indices], length))

    def _read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.utf8) - 7, "<u8", self.utf8, strides=(1,))
        return uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    return _tokenize(texts, _WHITESPACE_SPLIT_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric words. Each ideograph or kana is its own word."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return _tokenize(
        pc.replace_substring_regex(casefolded, _IDEOGRAPH_OR_SYMBOL_PATTERN, r" \1 "),
        _PUNCTUATION_SPLIT_TABLE,
    )


def _tokenize(texts: pa.Array, translation_table: bytes) -> Words:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, text_offsets = to_utf8_buffer(
        pc.binary_join_element_wise(texts, empty, space)
    )
    utf8 = np.frombuffer(data.translate(translation_table) + b" " * 8, np.uint8)
    boundaries = np.flatnonzero(np.diff(utf8 != _SPACE, prepend=False))
    starts = boundaries[::2].copy()
    return Words(
        utf8, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive `hashes`."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows]
    for offset in range(1, width):
        window_hashes = (
            window_hashes * _GOLDEN_RATIO + hashes[offset : offset + num_windows]
        )
    return mix64(window_hashes)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and their per-text offsets.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    starts = counts_to_offsets(word_counts + padding)[:-1]
    return rolling_hashes(padded, width)[
        concat_ranges(starts, shingle_counts)
    ], counts_to_offsets(shingle_counts)
