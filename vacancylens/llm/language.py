"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter and its neighbours are bound into one
vector by multiplying their vectors after rotating them by position, and a text is the sum of these.
Texts of one language share their frequent letter groups, so the sum over known texts of a language
is its prototype, and a text belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.pieces import blocks

DIMENSIONS = 1024
UNKNOWN = "und"
GAP = 0  # stands for everything that is not a letter


def letter_vectors(code_points: np.ndarray) -> np.ndarray:
    """The +1/-1 vector of each code point, the same in every process."""
    return np.stack([np.random.default_rng(int(c)).choice(np.array([-1, 1], np.float32), DIMENSIONS) for c in code_points])


# Texts bundled at a time.
TOGETHER = 1000


class Bundler:
    """Vectors of texts; letter vectors are kept once drawn."""

    def __init__(self) -> None:
        self.lowered = np.full(0x110000, -1, np.int32)
        self.vectors: dict[int, np.ndarray] = {}

    def _letters(self, text: str) -> np.ndarray:
        """Lower-case letters of a text as code points, everything else as ``GAP``."""
        raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        letters = self.lowered[raw]
        if (letters < 0).any():
            for c in np.unique(raw[letters < 0]).tolist():
                self.lowered[c] = ord(chr(c).lower()[0]) if chr(c).isalpha() else GAP
            letters = self.lowered[raw]
        return letters

    def bundle(self, texts: list[str]) -> np.ndarray:
        """One row per text: the sum over its letters of the letter bound with both neighbours."""
        if len(texts) > TOGETHER:  # bounds the table of texts by letter groups
            return np.concatenate([self.bundle(texts[i : i + TOGETHER]) for i in range(0, len(texts), TOGETHER)])
        letters = self._letters(" " + "  ".join(texts) + " ")
        alphabet, symbols = np.unique(letters, return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])[1:-1]
        centre = letters[1:-1] != GAP
        size = len(alphabet)
        groups = (symbols[:-2].astype(np.int64) * size + symbols[1:-1]) * size + symbols[2:]
        distinct, group = np.unique(groups[centre], return_inverse=True)
        for c in alphabet.tolist():
            if c not in self.vectors:
                self.vectors[c] = letter_vectors(np.array([c]))[0]
        known = np.stack([self.vectors[c] for c in alphabet.tolist()])
        before, middle, after = np.roll(known, 2, axis=1), np.roll(known, 1, axis=1), known
        sums = np.zeros((len(texts), DIMENSIONS), np.float32)
        for start in range(0, len(distinct), 8192):  # bounds the matrices for alphabets of many letters
            part = distinct[start : start + 8192]
            bound = before[part // size**2] * middle[part // size % size] * after[part % size]
            inside = (group >= start) & (group < start + len(part))
            cells = owner[centre][inside] * len(part) + group[inside] - start
            counts = np.bincount(cells, minlength=len(texts) * len(part)).reshape(len(texts), -1)
            sums += counts.astype(np.float32) @ bound
        return sums


def train_languages(
    known: DataFrame, per_language: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> pd.DataFrame:
    """Prototypes ``(lang, vector)`` from about ``per_language`` texts of each language, drawn by a hash of id and text.

    Rows with a null text or language are left out.  The draw bounds the work of training only.
    """
    drawn_by = F.xxhash64(id_col, text_col).alias("hash")
    rows = known.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), drawn_by).dropna()
    counts = rows.groupBy("lang").count().withColumn("share", F.lit(float(per_language)) / F.col("count"))
    drawn = rows.join(F.broadcast(counts), "lang").where(F.pmod("hash", F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundler, totals = Bundler(), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for block in blocks(texts):
                    totals[lang] = totals.get(lang, 0) + bundler.bundle(block).sum(0, dtype=np.float64)
        yield pd.DataFrame({"lang": list(totals), "vector": [v.tolist() for v in totals.values()]})

    parts = drawn.select("lang", "text").repartition(8).mapInPandas(sums, "lang string, vector array<double>").toPandas()
    summed = [(lang, np.sum(np.stack(list(group)), axis=0)) for lang, group in parts.groupby("lang")["vector"]]
    return pd.DataFrame(summed, columns=["lang", "vector"])


def identify_languages(docs: DataFrame, prototypes: pd.DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row: the nearest prototype and its cosine, 0 to 1.

    A null text and a text without letters are ``und`` with score 0, as is everything without
    prototypes.  Repeated rows and null ids are kept; other columns are not read.
    """
    names = np.array([*prototypes["lang"], UNKNOWN], dtype=object)
    matrix = np.stack([*prototypes["vector"], np.zeros(DIMENSIONS)]).astype(np.float32)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    shared = docs.sparkSession.sparkContext.broadcast((names, matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler, (names, matrix) = Bundler(), shared.value
        for batch in batches:
            langs, scores = [], []
            for block in blocks(t.as_py() or "" for t in batch.column(1)):
                sums = bundler.bundle(block)
                length = np.linalg.norm(sums, axis=1)
                cosine = sums @ matrix.T / np.maximum(length, 1e-12)[:, None]
                cosine[:, -1] = -2
                cosine[length == 0, -1] = 2
                best = cosine.argmax(1)
                langs += names[best].tolist()
                scores += np.where(length == 0, 0, cosine.max(1).clip(0, 1)).tolist()
            columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id long, lang_pred string, score double")
