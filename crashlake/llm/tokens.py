"""Token ids of whole texts by a public tokenizer file.

Running the tokenizer over every word of a corpus costs far more than the words
differ: most of them repeat. Each task therefore cuts texts where no token can
cross, hands only pieces it has not seen lately to the tokenizer, and copies the
ids of the others.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.text_arrays import lowered_codes, packed, slices, spans, word_hashes

_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_MARK = np.array([33 <= i < 127 and not chr(i).isalnum() for i in range(256)])


def piece_starts(data: np.ndarray, offsets: np.ndarray, whole: list[tuple[int, int]] = ()) -> np.ndarray:
    """Where texts may be cut without changing their tokens: before white space
    that follows something else, and before a mark that follows a letter. Each range
    in ``whole`` is a piece of its own.

    White space counts only after a character that is surely none itself: Unicode
    has spaces whose UTF-8 form begins with C2, E1, E2 or E3, and runs of mixed
    spaces must stay together.
    """
    before = np.concatenate([[32], data[:-1]]) if len(data) else data
    start = _MARK[data] & _LETTER[before]
    at = np.flatnonzero(_SPACE[data])
    at = at[at >= 4]
    one, two, three, four = (data[at - k] for k in (1, 2, 3, 4))
    tail = one & 0xC0 == 0x80
    plain = (one > 32) & (one < 127)
    wide = tail & ((two >= 0xC3) | (two & 0xC0 == 0x80) & ((three >= 0xE4) | (three & 0xC0 == 0x80) & (four >= 0xF0)))
    start[at[plain | wide]] = True
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    for first, end in whole:
        start[first:end] = False
        start[first] = True
        start[end : end + 1] = True
    return np.flatnonzero(start)


class PieceTokenizer:
    """Ids of many texts at once. ``slots`` bounds what is remembered: a piece whose
    slot another one takes is simply tokenized again when it comes back."""

    def __init__(self, path: str, slots: int = 1 << 21, keep_ids: int = 1 << 23, plain_names: bool = False):
        """With ``plain_names`` the names of added tokens are ordinary text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_names
        # Names such as <|endoftext|> have one id wherever a text holds them; the longest one counts.
        names = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, names))) if names and not plain_names else None
        normalizer = self.tokenizer.normalizer
        folds = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.codes = {"codes": lowered_codes()} if folds else {}
        self._remember(slots, keep_ids)

    def _remember(self, slots: int, keep_ids: int) -> None:
        self.shift = np.uint64(64 - int(slots).bit_length() + 1)
        self.slots, self.keep_ids = slots, keep_ids
        self.clear()

    def clear(self) -> None:
        self.key = np.zeros(self.slots, np.uint64)
        self.first = np.zeros(self.slots, np.int64)
        self.count = np.zeros(self.slots, np.int32)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _ids_of(self, pieces: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return piece_starts(data, offsets, self._added_tokens(data, offsets))

    def _tokenized(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())]
        found = self._ids_of(pieces)
        count = np.fromiter(map(len, found), np.int32, len(found))
        first = self.used + np.cumsum(count, dtype=np.int64) - count
        self.used += int(count.sum())
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(self.used, np.int32)])
        self.ids[self.used - int(count.sum()) : self.used] = [i for x in found for i in x]
        return first, count

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Where the file's added tokens stand; none reaches into the next text."""
        if self.added is None:
            return []
        raw, bounds = data.tobytes(), offsets.tolist()
        return [found.span() for a, b in zip(bounds, bounds[1:]) for found in self.added.finditer(raw, a, b)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if self.used > self.keep_ids:
            self.clear()
        start = self._starts(data, offsets)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        end = np.append(start[1:], len(data))
        key = word_hashes(data, start, end, **self.codes) ^ (end - start).astype(np.uint64)
        slot = ((key * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)
        first, count = self.first[slot], self.count[slot]
        new = np.flatnonzero(self.key[slot] != key)
        if len(new):
            _, once, which = np.unique(key[new], return_index=True, return_inverse=True)
            once = new[once]
            new_first, new_count = self._tokenized(data, start[once], end[once])
            first[new], count[new] = new_first[which], new_count[which]
            self.key[slot[once]], self.first[slot[once]], self.count[slot[once]] = key[once], new_first, new_count
        ids = self.ids[spans(first, count.astype(np.int64))]
        before = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        return ids, np.diff(before[np.searchsorted(start, offsets)])


_tokenizers: dict[str, PieceTokenizer] = {}


def tokenizer_of(path: str) -> PieceTokenizer:
    """One per worker process and file; later tasks go on with what it remembers."""
    if path not in _tokenizers:
        _tokenizers[path] = PieceTokenizer(path)
    return _tokenizers[path]


def encoded(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, kind: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids, counts = tokenizer_of(tokenizer_path).encode(*packed(batch.column("text")))
        ends = np.cumsum(counts)
        ids = np.insert(ids, ends, end_id).astype(kind)
        counts = counts + 1
        bounds = np.concatenate([[0], np.cumsum(counts) * ids.itemsize])
        raw = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), raw.cast(pa.binary())], ["doc_id", "n_tokens", "ids"]
        )


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int, kind: str = "<u4") -> DataFrame:
    """Each document's ids with ``end_id`` after the last one.

    Takes ``doc_id`` and ``text``. Returns doc_id, n_tokens and ``ids``: unsigned
    32-bit integers, little-endian, in one binary value (or of another numpy ``kind``). A null or empty text has
    only the end id. An added token of the file, such as <|endoftext|>, keeps its one
    id inside a text.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(lambda batches: encoded(batches, tokenizer_path, end_id, kind), "doc_id long, n_tokens long, ids binary")
