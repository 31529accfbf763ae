"""Fill-in-the-middle examples: a document's middle is moved to the end, for a model to learn to fill gaps.

A document is a piece table: descriptors (buffer, start, length) over two buffers that never change, its
own bytes and the sentinels.  Cutting splits descriptors and an arrangement permutes them; no text is
copied until the result is written, and digests read the descriptors one after the other.  The inverse
permutation puts a transformed text back in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAIN, SPM, PSM = "plain", "spm", "psm"
# Pieces of a document in its own order, then the sentinels before its prefix, suffix and middle.
PREFIX, MIDDLE, SUFFIX, P, S, M = range(6)
ARRANGEMENTS = {PSM: (P, PREFIX, S, SUFFIX, M, MIDDLE), SPM: (S, SUFFIX, P, PREFIX, M, MIDDLE)}
SENTINELS = ("<P>", "<S>", "<M>")
BLANK = np.isin(np.arange(256), [*b"\x20\x09\x0a\x0b\x0c\x0d"])
# Bytes of texts handed back to Spark at a time.
BLOCK = 16_000_000


class PieceTable:
    """A text as descriptors ``(buffer, start, length)`` over buffers that stay as they are."""

    def __init__(self, *buffers: bytes):
        self.buffers = [memoryview(b) for b in buffers]
        self.pieces = [(i, 0, len(b)) for i, b in enumerate(buffers)]

    def cut(self, piece: int, lengths: Sequence[int]) -> None:
        """Split a piece into parts of these lengths and what is left."""
        buffer, start, length = self.pieces[piece]
        parts = []
        for n in lengths:
            parts.append((buffer, start, n))
            start, length = start + n, length - n
        self.pieces[piece : piece + 1] = [*parts, (buffer, start, length)]

    def arrange(self, order: Sequence[int]) -> None:
        self.pieces = [self.pieces[i] for i in order]

    def __iter__(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start : start + length] for buffer, start, length in self.pieces)

    def digest(self) -> str:
        sha = hashlib.sha256()
        for part in self:
            sha.update(part)
        return sha.hexdigest()


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: a word with the white space before it, or white space that ends the text."""
    blank = BLANK[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    return np.append(ends, len(text)) if text else ends


def characters(text: memoryview) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


class Infill:
    """Arranges documents for infilling; the same settings put them back in order."""

    def __init__(self, seed: int, rate: int, spm_rate: int, sentinels: Sequence[str]):
        self.seed, self.rate, self.spm_rate = seed, rate, spm_rate
        self.marks = [s.encode() for s in sentinels]
        # A sentinel may only be found where it was put, whatever text stands beside it.
        overlap = any(a[i:] == b[: len(a) - i] for a in self.marks for b in self.marks for i in range(1, len(a)))
        if len(set(self.marks)) != 3 or not all(self.marks) or overlap or any(a in b for a in self.marks for b in self.marks if a != b):
            raise ValueError("sentinels must be three different strings that do not overlap")

    def arrange(self, doc_id: int | None, text: bytes) -> tuple[int, str, int | None, int | None, PieceTable]:
        """``(units, form, characters of the prefix, of the middle, pieces of the result)``."""
        ends = unit_ends(text)
        first, second, chosen, kind = draws(self.seed, doc_id)
        table = PieceTable(text)
        if not text or chosen % 100 >= self.rate or any(mark in text for mark in self.marks):
            return len(ends), PLAIN, None, None, table
        offsets = [0, *(int(ends[n - 1]) if n else 0 for n in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))]
        table = PieceTable(text, *self.marks)
        table.cut(0, np.diff(offsets).tolist())
        prefix, middle = (characters(part) for part in list(table)[:2])
        form = SPM if kind % 100 < self.spm_rate else PSM
        table.arrange(ARRANGEMENTS[form])
        return len(ends), form, prefix, middle, table

    def restore(self, form: str, output: bytes) -> PieceTable:
        """The pieces of the document that was arranged into ``output``."""
        table = PieceTable(output)
        if form == PLAIN:
            return table
        order = ARRANGEMENTS[form]
        lengths, at = [], 0
        for piece in order:
            if piece in (P, S, M):
                begin = output.index(self.marks[piece - P], at)
                lengths += [begin - at] * (begin > 0) + [len(self.marks[piece - P])]
                at = begin + lengths[-1]
        table.cut(0, lengths)
        table.arrange(np.argsort(order)[: P].tolist())
        return table


def infill_documents(
    docs: DataFrame,
    seed: int = 42,
    rate: int = 50,
    spm_rate: int = 80,
    sentinels: Sequence[str] = SENTINELS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Move the middle of ``rate`` percent of the documents to their end, marked by sentinels.

    Returns ``(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256, restored_sha256)`` per
    row: the number of units that a cut may stand between, the form (``plain``, or ``spm`` for
    ``spm_rate`` percent of the others, else ``psm``), the new text with its digest, and the digest of the
    text rebuilt from it.  Empty and null texts, and those that hold a sentinel, stay plain; a null id
    draws like an empty one; rows that repeat are arranged alike; other columns are not read.
    """
    infill = Infill(seed, rate, spm_rate, sentinels)
    schema = (
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
        "output string, output_sha256 string, restored_sha256 string"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _sized(_arranged(infill, batch)):
                yield _batch(rows, schema)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, schema)


def restore_documents(infilled: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """``(doc_id, text)``: the documents that ``infill_documents`` arranged, from ``output`` and ``form``."""
    infill, schema = Infill(0, 0, 0, sentinels), "doc_id long, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*batch.columns, strict=True)
            texts = ((i.as_py(), b"".join(infill.restore(form.as_py(), output.as_py()))) for i, form, output in columns)
            for rows in _sized(texts):
                yield _batch(rows, schema)

    return infilled.select("doc_id", "form", F.col("output").cast("binary")).mapInArrow(run, schema)


def _arranged(infill: Infill, batch: pa.RecordBatch) -> Iterator[tuple]:
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        *facts, table = infill.arrange(doc_id, text.as_py() or b"")
        output = b"".join(table)
        yield doc_id, *facts, output, table.digest(), infill.restore(facts[1], output).digest()


def _sized(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows in lists that hold about ``BLOCK`` bytes of text."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
    )
