"""Pack tokenized documents into sequences of a fixed length with little left empty.

Best-two-fit: a sequence is filled greedily with the longest documents that still fit; then its
shortest document makes way if two unpacked documents fill the widened gap more tightly.  Documents
are packed in pools of bounded size as they are read, so nothing is shuffled, memory does not grow
with the input, and at most the last few sequences of a pool stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from vacancylens.llm.pieces import SPLIT_PATTERN, WordCache, read_ranks

# Documents packed together, and the token bytes at which a pool is closed early.
POOL = 8192
POOL_BYTES = 100_000_000
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` (1 to ``capacity``) by sequence."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, length in enumerate(lengths):
        waiting[length].append(i)
    present = sum(1 << n for n, items in enumerate(waiting) if items)  # bit n: a document of n tokens waits

    def longest(room: int) -> int:
        return (present & ((2 << room) - 1)).bit_length() - 1 if room > 0 else -1

    def take(length: int) -> int:
        nonlocal present
        item = waiting[length].pop()
        if not waiting[length]:
            present ^= 1 << length
        return item

    sequences = []
    while present:
        gap, sequence = capacity, []
        while (length := longest(gap)) > 0:
            sequence.append(take(length))
            gap -= length
        if gap and present:
            short = lengths[sequence[-1]]
            room, best = gap + short, (short, 0, 0)
            first = longest(room - 1)
            while first > 0 and 2 * first > best[0] and best[0] < room:
                second = longest(min(first, room - first))
                if second == first and len(waiting[first]) < 2:
                    second = longest(first - 1)
                if second > 0:
                    best = max(best, (first + second, first, second))
                first = longest(first - 1)
            if best[1]:
                removed = sequence.pop()
                sequence += [take(best[1]), take(best[2])]
                waiting[short].append(removed)
                present |= 1 << short
        sequences.append(sequence)
    return sequences


class WordTokenizer:
    """Token ids of texts by a rank file; strings of special tokens in a text are ordinary text."""

    def __init__(self, ranks: bytes):
        ids = read_ranks(ranks)
        self.encoding = Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})
        self.token_bytes = np.zeros(max(ids.values()) + 1, np.int64)
        self.token_bytes[list(ids.values())] = [len(token) for token in ids]
        self.cache = WordCache(self.encode_parts)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Packed ids of each string.  Strings " word" are encoded in runs, which is cheaper than one by one."""
        out = [b""] * len(parts)
        joined = [i for i, part in enumerate(parts) if part[:1] == " " and not part[-1].isspace()]
        for i in set(range(len(parts))).difference(joined):
            out[i] = self._ids(parts[i]).tobytes()
        for start in range(0, len(joined), 10_000):
            run = joined[start : start + 10_000]
            ids = self._ids("".join([parts[i] for i in run]))
            ends = np.cumsum([len(parts[i].encode()) for i in run])
            cuts = (np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1) * 4
            packed, begin = ids.tobytes(), 0
            for i, end in zip(run, cuts.tolist(), strict=True):
                out[i] = packed[begin:end]
                begin = end
        return out


def _packed(pool: list[tuple[int | None, bytes]], capacity: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    pieces = []  # (pool index, piece, start, length)
    for i, (_, ids) in enumerate(pool):
        total = len(ids) // 4
        cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
        pieces += [(i, k, a, b - a) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    rows = []
    sequences = best_two_fit([p[3] for p in pieces], capacity)
    for number, sequence in enumerate(sequences, first_sequence):
        offset = 0
        for item in sequence:
            i, piece, start, length = pieces[item]
            doc_id, ids = pool[i]
            rows.append((doc_id, piece, start, length, ids[4 * start : 4 * (start + length)], number, offset))
            offset += length
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names), first_sequence + len(sequences)


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per placed piece: ``(doc_id, piece, start, length, ids, sequence_id, offset)``.

    A document is its token ids and ``end_id``.  Documents longer than ``capacity`` are cut into full
    pieces, the first of which takes the remainder.  ``ids`` holds little-endian unsigned 32-bit
    integers; ``start`` counts the document's ids before the piece and ``offset`` those before it in
    its sequence.  A null text counts as empty, which leaves the end id alone; repeated rows and null
    ids are packed like any others; other columns are not read.

    Partitions are merged (not shuffled) until a pool of documents fills in most of them.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew for each task, so that a worker gives its memory back to the steps that follow.
        cache = WordTokenizer(ranks.value).cache
        sequence = TaskContext.get().partitionId() << 40
        pool, size = [], 0
        for batch in batches:
            ids = cache.encode(t.as_py() or "" for t in batch.column(1))
            for doc_id, tokens in zip(batch.column(0).to_pylist(), ids, strict=True):
                pool.append((doc_id, tokens + end))
                size += len(tokens)
                if len(pool) >= POOL or size >= POOL_BYTES:
                    packed, sequence = _packed(pool, capacity, sequence)
                    yield packed
                    pool, size = [], 0
        if pool:
            yield _packed(pool, capacity, sequence)[0]

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.coalesce(docs.count() // POOL + 1).mapInArrow(run, SCHEMA)
