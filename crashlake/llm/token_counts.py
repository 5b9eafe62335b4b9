"""Count each text's tokens under a unigram model, without making the tokens.

The best split of a word's beginning is the best split of every word that begins so.
New words are therefore put in a trie, and the forward score is computed once per
node: the best over all vocabulary pieces that end there. The node where a word ends
holds its number of tokens. Long words share few beginnings and would make the trie
deep; they are read once from left to right instead.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.storage import read_table
from crashlake.llm.text_arrays import SubstringHashes, packed, slices, spans

WORD_START = "▁".encode()
#: Longer words are not put in the trie, which bounds its depth.
WORD_BYTES = 64
#: Bytes of long words whose pieces are looked up at once.
BLOCK = 1 << 16
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def vocabulary_scores(path: str) -> dict[bytes, float]:
    """Log probabilities of a vocabulary file's pieces by Zipf's law over their rank.
    Every byte is a piece too, a rare one where the vocabulary lacks it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ranked = sorted((-model.get_score(i), i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    scale = np.log(np.sum(1 / np.arange(1.0, len(ranked) + 1)))
    scores = {model.id_to_piece(i).encode(): -np.log(rank) - scale for rank, (_, i) in enumerate(ranked, 1)}
    rare = min(scores.values()) - 5
    return {bytes([b]): rare for b in range(256)} | scores


def marked_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words data[start:end] in a row, each behind the mark for a word's start, and
    where each one ends."""
    size = end - start + len(WORD_START)
    ends = np.cumsum(size)
    words = np.empty(ends[-1], np.uint8)
    words[spans(ends - size, np.full(len(size), len(WORD_START)))] = np.tile(np.frombuffer(WORD_START, np.uint8), len(size))
    words[spans(ends - size + len(WORD_START), size - len(WORD_START))] = data[spans(start, end - start)]
    return words, ends


class TrieCounter:
    """Number of tokens in the likeliest split of words. ``slots`` bounds what is
    remembered between calls."""

    def __init__(self, scores: dict[bytes, float], slots: int = 1 << 21):
        self.depth = max(map(len, scores))
        data = np.frombuffer(b"".join(scores), np.uint8)
        ends = np.cumsum([len(p) for p in scores])
        starts = np.concatenate([[0], ends[:-1]])
        keys = SubstringHashes(data).of(starts, ends)
        order = np.argsort(keys)
        self.pieces, self.scores = keys[order], np.array(list(scores.values()))[order]
        self.sizes = np.unique(ends - starts).tolist()
        self.likely = np.zeros(1 << 20, bool)  # by a key's upper bits; rules most substrings out
        self.likely[keys >> np.uint64(44)] = True
        self.known, self.tokens = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self.shift = np.uint64(64 - int(slots).bit_length() + 1)

    def _score(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.pieces, keys), len(self.pieces) - 1)
        return np.where(self.pieces[at] == keys, self.scores[at], -np.inf)

    def count_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each word data[start:end], by one trie over all of them. Equal
        scores go to the shorter last piece."""
        size = end - start
        order = np.argsort(size)[::-1]
        start, size = start[order], size[order]
        hashes = SubstringHashes(data)
        # node[l][w]: the trie node of word w's first l bytes; words stand longest first.
        node = [np.zeros(len(start), np.int64)]
        best, used = [np.zeros(1)], [np.zeros(1, np.int32)]
        out = np.zeros(len(start), np.int32)
        for length in range(1, int(size[0]) + 1 if len(size) else 0):
            live = np.searchsorted(-size, -length, "right")
            prefix = hashes.of(start[:live], start[:live] + length)
            _, one, which = np.unique(prefix, return_index=True, return_inverse=True)
            score, count = np.full(len(one), -np.inf), np.zeros(len(one), np.int32)
            for last in range(1, min(length, self.depth) + 1):
                before = node[length - last][one]
                piece = hashes.of(start[one] + length - last, start[one] + length)
                total = best[length - last][before] + self._score(piece)
                better = total > score
                score[better], count[better] = total[better], used[length - last][before[better]] + 1
            node.append(which)
            best.append(score)
            used.append(count)
            ended = np.flatnonzero(size[:live] == length)
            out[ended] = count[which[ended]]
        result = np.empty_like(out)
        result[order] = out
        return result

    def count_long_words(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word, for words of any length that stand in a row up to their
        ``ends``. No piece crosses a word's end. A position's score follows from those
        of the ``depth`` positions before it, which each block hands to the next."""
        used = np.zeros(len(data) + 1, np.int64)
        best, count = [0.0], [0]
        for a in range(0, len(data), BLOCK):
            first, b = max(a - self.depth, 0), min(a + BLOCK, len(data))
            word = np.searchsorted(ends, np.arange(first, b), "right")
            hashes, found = SubstringHashes(data[first:b]), []
            for size in self.sizes:
                skip = max(a + 1 - size - first, 0)
                keys = hashes.windows(size)[skip:]
                at = np.flatnonzero(self.likely[keys >> np.uint64(44)])
                score, at = self._score(keys[at]), at + skip
                inside = (score > -np.inf) & (word[at] == word[at + size - 1])
                found.append((at[inside], at[inside] + size, score[inside]))
            begin, end, score = map(np.concatenate, zip(*found))
            order = np.argsort(end, kind="stable")
            best += [-np.inf] * (b - a)
            count += [0] * (b - a)
            for i, j, s in zip(begin[order].tolist(), end[order].tolist(), score[order].tolist()):
                if best[i] + s > best[j]:
                    best[j], count[j] = best[i] + s, count[i] + 1
            used[a + 1 : b + 1] = count[a + 1 - first :]
            keep = min(self.depth, b) + 1
            best, count = [x - best[-1] for x in best[-keep:]], count[-keep:]
        return np.diff(used[ends], prepend=0)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        ink = ~_SPACE[data]
        first = ink & np.concatenate([[True], ~ink[:-1]])[: len(ink)]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        first &= ink
        start = np.flatnonzero(first)
        if not len(start):
            return np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1, np.int64)
        last = ink & np.concatenate([~ink[1:], [True]])
        last[offsets[1:][offsets[1:] > 0] - 1] = True
        end = np.flatnonzero(last & ink) + 1
        long = end - start > WORD_BYTES
        key = SubstringHashes(data).of(start, end) ^ (end - start).astype(np.uint64)
        slot = ((key * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)
        tokens = self.tokens[slot]
        new = np.flatnonzero((self.known[slot] != key) & ~long)
        if len(new):
            _, once, which = np.unique(key[new], return_index=True, return_inverse=True)
            once = new[once]
            words, ends = marked_words(data, start[once], end[once])
            counted = self.count_words(words, np.append(0, ends[:-1]), ends)
            tokens[new] = counted[which]
            self.known[slot[once]], self.tokens[slot[once]] = key[once], counted
        if long.any():
            tokens[long] = self.count_long_words(*marked_words(data, start[long], end[long]))
        sums = np.concatenate([[0], np.cumsum(tokens, dtype=np.int64)])
        bounds = np.searchsorted(start, offsets)
        return np.diff(bounds), np.diff(sums[bounds])


_counters: dict[str, TrieCounter] = {}


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Takes doc_id and text; returns doc_id, n_words and n_tokens over whole texts.

    Words stand between ASCII white space and may have any length; each is split by
    itself, with the mark for a word's start before it. Null and empty texts have 0; repeated rows stay.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary_path not in _counters:
            _counters[vocabulary_path] = TrieCounter(vocabulary_scores(vocabulary_path))
        for batch in slices(batches):
            words, tokens = _counters[vocabulary_path].count(*packed(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of words and of unigram tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
