"""Texts of an Arrow batch as one numpy byte array, and hashes of its substrings."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once: work arrays take 50 to 100 times as much.
SLICE_BYTES = 512 << 10


def packed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset where each one starts,
    with the total at the end. A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text: memory follows
    the longest text and not the number of rows Spark sends at once."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the range (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between calls."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


class SubstringHashes:
    """Polynomial prefix hashes modulo 2**64: the hash of any substring costs two
    look-ups, whatever its length. Equal substrings have equal hashes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _BYTE_CODES):
        power, self.inverse = _powers_to(len(data))
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * power[: len(data)], out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.prefix[end] - self.prefix[start]) * self.inverse[start]

    def windows(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes."""
        n = len(self.prefix) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self.prefix[width:] - self.prefix[:n]) * self.inverse[:n]


#: Longer substrings can be made to collide under hashes modulo 2**64, so words above
#: this size take another hash.
LONG_WORD = 256


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Hashes of ascending ranges that don't overlap. Works through long texts in
    blocks, so that memory doesn't grow with them."""
    out = np.zeros(len(start), np.uint64)
    long = end - start > LONG_WORD
    for i in np.flatnonzero(long).tolist():
        digest = hashlib.blake2b(digest_size=8)
        for a in range(start[i], end[i], SLICE_BYTES):
            digest.update(codes[data[a : min(a + SLICE_BYTES, end[i])]])
        out[i] = int.from_bytes(digest.digest(), "little")
    short = np.flatnonzero(~long)
    bounds = np.flatnonzero(np.diff(start[short] // SLICE_BYTES, prepend=-1))
    for a, b in zip(bounds.tolist(), [*bounds[1:].tolist(), len(short)]):
        some = short[a:b]
        first = start[some[0]]
        out[some] = SubstringHashes(data[first : end[some[-1]]], codes).of(start[some] - first, end[some] - first)
    return out


def lowered_codes() -> np.ndarray:
    """Byte codes under which A-Z hash as a-z."""
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    return codes


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
