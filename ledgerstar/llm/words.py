"""Words of whole batches of text as 64-bit hashes, computed on the bytes Arrow delivers.

A word is a run of digits, letters and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Bytes of text that one step works on; a longer text is one step by itself.
STEP_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that their order is as good as random."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _byte_codes() -> np.ndarray:
    """A random number for each byte of a word, A-Z as a-z, and 0 for all other bytes."""
    byte = np.arange(256)
    byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    in_word = (byte >= 128) | ((byte >= 48) & (byte <= 57)) | ((byte >= 97) & (byte <= 122))
    return np.where(in_word, mix(byte.astype(np.uint64) + np.uint64(1)) | np.uint64(1), np.uint64(0))


_CODES = _byte_codes()
_ALL_BYTES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, STEP_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`sum_hash` takes the hash of any stretch of bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_ALL_BYTES[data] * _powers(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def sum_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for equal bytes, wherever they stand."""
    return (sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array end to end, and where each text starts; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, stem_bytes: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start among them.

    With ``stem_bytes``, words that agree in so many first bytes share a hash.
    """
    data, offsets = text_bytes(texts)
    codes = _CODES[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = codes != 0
    first = inside[1:] & ~inside[:-1]
    borders = offsets[1:-1]  # a word never runs on into the next text
    first[borders] = inside[borders + 1]
    starts = np.flatnonzero(first[:-1])
    last = inside[:-1] & ~inside[1:]
    last[borders] |= inside[borders]
    ends = np.flatnonzero(last)
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def steps(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``STEP_BYTES`` of text in each."""
    for batch in batches:
        texts = batch.column(column)
        _, offsets = text_bytes(texts)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
