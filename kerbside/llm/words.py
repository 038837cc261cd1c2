"""Vectorized tokenization, shingling and multisets for batches of texts, using flat arrays.

A word is a run of letters and digits in any script. Whitespace and ASCII, Latin-1, general and CJK
punctuation act as delimiters. Words and shingles are represented by their hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.llm.arrays import GOLDEN_GAMMA, expand_runs, counts_to_offsets, mix64
from kerbside.llm.columns import document_text

_ELEMENT_BITS = 48
_SLICE_ROWS = 4096
_SLICE_BYTES = 2**19

_IS_WORD_BYTE = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# UTF-8 of U+0080-00BF, U+2000-203F and U+3000-303F as (lead byte, max second byte, length).
_PUNCTUATION = ((0xC2, 0xBF, 2), (0xE2, 0x80, 3), (0xE3, 0x80, 3))


def sanitized_text() -> Column:
    """Return the `text` column as a non-null string with invalid UTF-8 replaced."""
    return F.make_valid_utf8(document_text())


def iter_slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices of the columns, each with up to about 512 KiB of text."""
    texts = [
        column for column in columns if column.type in (pa.string(), pa.large_string())
    ]
    offsets = counts_to_offsets(
        sum(pc.binary_length(text).to_numpy().astype(np.int64) for text in texts)
    )
    start, num_rows = 0, len(columns[0])
    while start < num_rows:
        end = min(
            np.searchsorted(offsets, offsets[start] + _SLICE_BYTES),
            start + _SLICE_ROWS,
            num_rows,
        )
        yield [column[start:end] for column in columns]
        start = end


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` to small slices to bound its memory usage."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(*chunk) for chunk in iter_slices(*columns)])

    return F.arrow_udf(apply_in_slices, return_type)


class Multisets(NamedTuple):
    """Multisets as parallel arrays, sorted by owner and element. Elements are 48-bit hashes."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, owner: np.ndarray, hashes: np.ndarray) -> Multisets:
        """Build multisets by counting each (owner, hash) pair. Supports up to 65,536 owners."""
        keys = (owner.astype(np.uint64) << _ELEMENT_BITS) | (
            hashes >> (64 - _ELEMENT_BITS)
        )
        keys, weight = np.unique(keys, return_counts=True)
        return cls(
            (keys >> _ELEMENT_BITS).astype(np.intp),
            keys & (2**_ELEMENT_BITS - 1),
            weight,
        )

    def keys(self) -> np.ndarray:
        """Return a packed integer key for each (owner, element) pair, in ascending order."""
        return (self.owner.astype(np.uint64) << _ELEMENT_BITS) | self.element

    def totals(self, num_multisets: int) -> np.ndarray:
        """Return the total weight of each multiset."""
        return np.bincount(self.owner, self.weight, num_multisets).astype(np.int64)


class TokenizedTexts:
    """A tokenized batch of texts.

    For each word, `owner` holds its text index, and `start` and `length` hold its byte range.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = True):
        texts = (pc.utf8_lower(texts) if fold_case else texts).cast(pa.string())
        delimited = pc.binary_join_element_wise(texts, "", " ")
        self.text_start = counts_to_offsets(pc.binary_length(delimited).to_numpy())
        raw = delimited.buffers()[2].to_pybytes()[: self.text_start[-1]] + bytes(8)
        self.data = np.frombuffer(raw, np.uint8)
        self._eights = np.ndarray(len(raw) - 7, "<u8", raw, strides=1)
        word_mask = np.frombuffer(bytearray(raw).translate(_IS_WORD_BYTE), bool)
        for lead_byte, max_second_byte, length in _PUNCTUATION:
            punct_offsets = np.flatnonzero(self.data == lead_byte)
            punct_offsets = punct_offsets[
                self.data[punct_offsets + 1] <= max_second_byte
            ]
            word_mask[punct_offsets[:, None] + np.arange(length)] = False
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.start = boundaries[::2].copy()
        self.length = boundaries[1::2] - boundaries[::2]
        self.first = np.searchsorted(self.start, self.text_start)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def leading_bytes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each byte range into a uint64."""
        return self._eights[start] & _LOW_BYTE_MASKS[np.minimum(length, 8)]

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, computed over all of its bytes."""
        acc = self.leading_bytes(self.start, self.length)
        long_words = np.flatnonzero(self.length > 8)
        word_idx, chunk_idx = expand_runs((self.length[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offset = 8 * (chunk_idx + 1)
        chunks = self.leading_bytes(
            self.start[word_idx] + offset, self.length[word_idx] - offset
        )
        np.add.at(
            acc, word_idx, mix64(chunks + offset.astype(np.uint64) * GOLDEN_GAMMA)
        )
        return mix64(acc)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of `width` words, in order.

        A text with fewer words produces one shingle, and a text with no words produces none.
        """
        padding = width - 1
        padded = np.zeros(len(self.owner) + padding * (len(self.counts) + 1), np.uint64)
        padded[np.arange(len(self.owner)) + padding * self.owner] = self.hashes()
        window_hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[shift : shift + len(window_hashes)]
        text_idx, offset = expand_runs(
            np.maximum(self.counts - padding, np.minimum(self.counts, 1))
        )
        return text_idx, mix64(
            window_hashes[self.first[text_idx] + padding * text_idx + offset]
        )

    def characters_before(
        self, text_idx: np.ndarray, byte_offset: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the buffer to character offsets within each text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        start = self.text_start[text_idx]
        extra_bytes = np.searchsorted(continuations, byte_offset) - np.searchsorted(
            continuations, start
        )
        return byte_offset - start - extra_bytes
