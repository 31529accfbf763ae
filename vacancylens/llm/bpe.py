"""Byte-level BPE: encode texts to token ids and decode them back.

Words are encoded together as the rows of padded matrices, one matrix per length class.  In each
round every row merges its leftmost pair of lowest rank; rows without a pair left leave the matrix.
Long rows link their cells and are compacted only when many are dead, so that a merge does not copy them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.pieces import SPLIT_PATTERN, WordCache, read_ranks

SPLIT = regex.compile(SPLIT_PATTERN)
NO_RANK = np.iinfo(np.int32).max
# Matrix cells encoded at a time, and words whose ids one worker remembers.
CELLS = 1_000_000
REMEMBERED = 400_000
# Rows of this many bytes are linked.
LONG_ROW = 200
DEAD = -2


class PairTable:
    """Merged id of a pair of ids: an open-addressing hash table in two numpy arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = 64 - max(4, int(len(keys) * 3).bit_length())
        self.keys = np.full(1 << (64 - self.shift), -1, np.int64)
        self.values = np.full(len(self.keys), NO_RANK, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(self.shift)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        out = self.values[slots]
        at = self.keys[slots]
        out[at != keys] = NO_RANK
        open_ = np.flatnonzero((at != keys) & (at != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            at = self.keys[slots[open_]]
            hit = at == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (at != -1)]
        return out


class BytePairs:
    """The tokens of a rank file and the merges between them."""

    def __init__(self, ranks: bytes):
        self.ids = read_ranks(ranks)
        merges = [
            (self.ids[token[:i]] << 32 | self.ids[token[i:]], rank)
            for token, rank in self.ids.items()
            for i in range(1, len(token))
            if token[:i] in self.ids and token[i:] in self.ids
        ]
        table = np.array(merges, np.int64).reshape(-1, 2)
        self.merged = PairTable(table[:, 0], table[:, 1].astype(np.int32))
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.cache = WordCache(self.encode_parts, REMEMBERED)

    def _merge_rows(self, words: list[bytes]) -> list[bytes]:
        """Encode words of similar length together."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        ids = np.full(filled.shape, -1, np.int32)
        ids[filled] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full((len(words), width), NO_RANK, np.int32)
        both = filled[:, 1:]
        ranks[:, :-1][both] = self.merged(ids[:, :-1][both], ids[:, 1:][both])
        rows, done = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            at = ranks.argmin(1)
            every = np.arange(len(rows))
            rank = ranks[every, at]
            if (ended := rank == NO_RANK).any():
                for row, final in zip(rows[ended].tolist(), ids[ended], strict=True):
                    done[row] = final[final >= 0].astype("<u4").tobytes()
                rows, ids, ranks, at, rank = rows[~ended], ids[~ended], ranks[~ended], at[~ended], rank[~ended]
                every = np.arange(len(rows))
            if not len(rows):
                break
            # Take the pair's right id out: all that follows moves one column to the left.
            width = ids.shape[1]
            kept = np.arange(width)[None, :] != (at + 1)[:, None]
            ids, ranks = ids[kept].reshape(-1, width - 1), ranks[kept].reshape(-1, width - 1)
            ids[every, at] = rank
            for left in (at - 1, at):
                ok = (left >= 0) & (left + 1 < width - 1)
                ok[ok] &= ids[every[ok], left[ok] + 1] >= 0
                ranks[every[ok], left[ok]] = self.merged(ids[every[ok], left[ok]], ids[every[ok], left[ok] + 1])
            ranks[every, at] = np.where(
                (at + 1 < width - 1) & (ids[every, np.minimum(at + 1, width - 2)] >= 0), ranks[every, at], NO_RANK
            )
        return done

    def _merge_long_rows(self, words: list[bytes]) -> list[bytes]:
        """The same for long words.  Every row loses one cell a round, so compacted rows stay equally long."""
        lengths = np.array([len(w) for w in words])
        filled = np.arange(int(lengths.max()) + 1) < lengths[:, None]  # the last cell is never filled
        ids = np.full(filled.shape, -1, np.int32)
        ids[filled] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        rows, done = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            count, width = ids.shape
            every, cells = np.arange(count), np.arange(width, dtype=np.int32)
            after, before = np.tile(np.minimum(cells + 1, width - 1), (count, 1)), np.tile(cells - 1, (count, 1))
            before[:, 0] = width - 1
            ranks = np.full(ids.shape, NO_RANK, np.int32)
            ranks[:, :-1] = self.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(count, -1)
            for _ in range(max(1, width // 4)):
                at = ranks.argmin(1)
                rank = ranks[every, at]
                if (rank == NO_RANK).any():
                    break
                gone = after[every, at]
                following, preceding = after[every, gone], before[every, at]
                ids[every, at], ids[every, gone], ranks[every, gone] = rank, DEAD, NO_RANK
                after[every, at], before[every, following] = following, at
                ranks[every, at] = self.merged(rank, ids[every, following])
                first = preceding == width - 1
                ranks[every, preceding] = np.where(first, NO_RANK, self.merged(ids[every, preceding], rank))
            ended = ranks.min(1) == NO_RANK
            for row, final in zip(rows[ended].tolist(), ids[ended], strict=True):
                done[row] = final[final >= 0].astype("<u4").tobytes()
            rows, ids = rows[~ended], ids[~ended]
            alive = ids != DEAD
            ids = ids[alive].reshape(len(rows), int(alive.sum(1).max(initial=0)))
        return done

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Packed ids of each string: little-endian unsigned 32-bit integers."""
        split = [[w.encode("utf-8", "surrogatepass") for w in SPLIT.findall(part)] for part in parts]
        found = {w: self.ids.get(w) for w in set().union(*split)} if split else {}
        ids = {w: i.to_bytes(4, "little") for w, i in found.items() if i is not None}
        rest = sorted((w for w, i in found.items() if i is None), key=len)
        while rest:
            # Rows of one matrix differ in length by a quarter at most.
            longest = len(rest[0]) * 5 // 4 + 1
            most = max(1, CELLS // longest)
            take = sum(1 for w in rest[:most] if len(w) <= longest)
            merge = self._merge_rows if longest < LONG_ROW else self._merge_long_rows
            ids.update(zip(rest[:take], merge(rest[:take]), strict=True))
            rest = rest[take:]
        return [b"".join(map(ids.__getitem__, words)) for words in split]


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, ids: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ids.items()}

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


@lru_cache(maxsize=2)
def _decoder(ranks: bytes) -> TokenBytes:
    return TokenBytes(read_ranks(ranks))


def encode_texts(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` per row: the token ids of the whole text, without special tokens.

    ``ids`` holds little-endian unsigned 32-bit integers.  With ``decoded`` they are also decoded at once,
    to ``text_bytes``, so that one worker serves for both.  The rank file is read where the job is
    started.  Null and empty texts have no tokens; repeated rows and null ids are kept as they are;
    other columns are not read.
    """
    schema = "doc_id long, n_tokens long, ids binary" + ", text_bytes binary" * decoded
    names = [field.split()[0] for field in schema.split(", ")]
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _encoder(ranks.value)
        for batch in batches:
            ids = list(pairs.cache.encode(t.as_py() or "" for t in batch.column(1)))
            columns = [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array(map(_decoder(ranks.value).decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_texts`` with the column ``text_bytes``: what the ids stand for."""
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _decoder(ranks.value)
        for batch in batches:
            texts = pa.array([tokens.decode(i.as_py()) for i in batch.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text_bytes"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids binary, text_bytes binary")
