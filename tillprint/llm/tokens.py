"""Vectorised tokenisation and hashing of a block of texts within a task."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillprint.operators.sampling import splitmix64
from tillprint.runtime.parallel import register_pickle_by_value

BLOCK_BYTES = 1 << 17

SPACE, LOWER, UPPER, DIGIT, SENTENCE_MARK, OTHER_MARK = (1 << bit for bit in range(6))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isdecimal():
        return DIGIT
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return SENTENCE_MARK if character in ".,;:" else OTHER_MARK


# Lookup tables for the Basic Multilingual Plane. Higher code points use the last entry and count as uncased letters.
_CHARACTER_CLASSES = np.array(
    [*map(_classify_character, map(chr, range(0x10000))), LOWER], np.uint8
)
_LOWERCASE_DELTAS = np.array(
    [*(ord(chr(code).lower()[0]) - code for code in range(0x10000)), 0], np.int32
)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return splitmix64(first * _HASH_MULTIPLIER + second)


def rolling_reduce(
    values: np.ndarray, width: int, combine=combine_hashes
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling; the combined halves may overlap."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about :data:`BLOCK_BYTES` of text, without splitting any text."""
    for batch in batches:
        offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(offsets // BLOCK_BYTES)), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class TextBuffer:
    """Texts concatenated as bytes or code points, with a newline before each text and after the last."""

    symbols: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of_bytes(cls, texts: list[bytes]) -> TextBuffer:
        symbols = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        return cls(symbols, 1 + counts_to_offsets([len(text) + 1 for text in texts]))

    @classmethod
    def of_characters(cls, texts: list[bytes]) -> TextBuffer:
        decoded = [text.decode("utf-8", "replace") for text in texts]
        symbols = np.frombuffer(
            "\n".join(["", *decoded, ""]).encode("utf-32-le"), "<i4"
        )
        return cls(symbols, 1 + counts_to_offsets([len(text) + 1 for text in decoded]))

    def classes(self) -> np.ndarray:
        return _CHARACTER_CLASSES.take(self.symbols, mode="clip")

    def lowered(self) -> TextBuffer:
        return TextBuffer(
            self.symbols + _LOWERCASE_DELTAS.take(self.symbols, mode="clip"),
            self.text_starts,
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> TokenSpans:
        return TokenSpans(self, starts, ends, np.searchsorted(starts, self.text_starts))

    def words(self) -> TokenSpans:
        """Tokenise on ASCII whitespace."""
        is_space = (self.symbols == 0x20) | (
            (self.symbols >= 0x09) & (self.symbols <= 0x0D)
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        return self.cut(boundaries[::2], boundaries[1::2])


@dataclass(frozen=True)
class TokenSpans:
    """Token offsets into a :class:`TextBuffer`. Text ``n`` has the tokens ``bounds[n]:bounds[n + 1]``."""

    tape: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first token index of each sliding window of ``width`` tokens within a text."""
        text_idx, position = enumerate_groups(np.maximum(self.counts() - width + 1, 0))
        return text_idx, self.bounds[text_idx] + position

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, reading it in 8-byte chunks."""
        itemsize = self.tape.symbols.itemsize
        padded = np.concatenate(
            [self.tape.symbols.view(np.uint8), np.zeros(8, np.uint8)]
        )
        chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = self.starts * itemsize
        lengths = (self.ends - self.starts) * itemsize
        hashes = splitmix64(chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        token_idx, chunk_idx = enumerate_groups(n_tail_chunks)
        token_idx = long_idx[token_idx]
        offsets = 8 * (chunk_idx + 1)
        tail_chunks = chunks[starts[token_idx] + offsets] & _LOW_BYTE_MASKS.take(
            lengths[token_idx] - offsets, mode="clip"
        )
        hashes[long_idx] += np.add.reduceat(
            combine_hashes(offsets.view(np.uint64), tail_chunks),
            counts_to_offsets(n_tail_chunks)[:-1],
        )
        return combine_hashes(lengths.view(np.uint64), hashes)


register_pickle_by_value(__name__)
