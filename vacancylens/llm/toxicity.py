"""Toxicity scores from compression distance.

Two zstandard dictionaries are built from labelled documents: one of word parts that toxic documents
use far more often than ordinary ones, one of the parts that ordinary documents use.  A word toxic
documents favour compresses better with the first.  A window is one word, spelled as overlapping
letter triples, so that one matching word outweighs what a match costs.  What a document saves over
all its words is turned into a probability by a logistic curve fitted to the labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
# Lengths of the word parts that are counted; parts include the space around a word.
PARTS = (5, 6, 7)
# How many standard errors more often toxic documents must hold a part.
SURPLUS = 6.0
ORDINARY_PARTS = 12_000
LEVEL = 12
# A saving of this many bytes marks a word as clearly toxic.
STRONG = 8
# The least score of a document that counts as toxic.
TOXIC = 0.3
REMEMBERED = 300_000


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def spell(word: str) -> bytes:
    padded = f"  {word} "
    return "".join([padded[i : i + 3] for i in range(len(padded) - 2)]).encode("utf-8", "replace")


def _parts(words: set[str]) -> set[str]:
    padded = [f" {w} " for w in words]
    return {w[i : i + n] for w in padded for n in PARTS for i in range(len(w) - n + 1)}


def _content(parts: list[str]) -> bytes:
    """Spelled parts in order of rising use, each unless a longer one holds it."""
    text = ""
    for part in parts:
        if part not in text:
            text = part + "\0" + text
    return b"".join(spell(part.strip()) for part in text.split("\0") if part.strip())


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


class Scorer:
    """Savings of words, remembered, and the features and scores of texts."""

    def __init__(self, model: ToxicityModel):
        self.toxic, self.ordinary = self._compressor(model.toxic), self._compressor(model.ordinary)
        self.weights = np.array(model.weights)
        self.savings: dict[str, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        parameters = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)

    def _saving(self, word: str) -> int:
        window = spell(word)
        short = len(self.toxic.compress(window))
        # Without a match a window stays as long as it is, so the other length can only be smaller.
        return max(0, len(self.ordinary.compress(window)) - short) if short < len(window) else 0

    def features(self, text: str) -> tuple[float, ...]:
        words = words_of(text)
        if len(self.savings) > REMEMBERED:
            self.savings = {}
        for word in set(words).difference(self.savings):
            self.savings[word] = self._saving(word)
        saved = np.array([0, *map(self.savings.__getitem__, words)])
        total, strong = saved.sum(), (saved >= STRONG).sum()
        n = len(saved)
        return 1.0, np.log1p(total), np.log(strong / n + 1e-3), np.log(total / n + 1e-3), np.log1p(saved.max())

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.features(text), self.weights))))


def fit(texts: list[str], toxic: list[int], stands_for: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Build the dictionaries and the curve.  Near copies of a text count once.

    ``stands_for`` tells how many documents an ordinary and a toxic row stand for, so that scores
    follow how common toxic documents are and not how many were drawn.  With one class missing, the dictionaries are empty and every score is that class.
    """
    distinct: dict[tuple[str, ...], tuple[str, set[str], int]] = {}
    for text, label in zip(texts, toxic, strict=True):
        words = set(words_of(text))
        distinct.setdefault(tuple(sorted(words, key=lambda w: (-len(w), w))[:5]), (text, words, label))
    rows = list(distinct.values())
    counts, documents = [Counter(), Counter()], [0, 0]
    for _, words, label in rows:
        counts[label].update(_parts(words))
        documents[label] += 1
    if not all(documents):
        return ToxicityModel(b"", b"", (5.0 if documents[1] else -5.0, 0.0, 0.0, 0.0, 0.0))

    def surplus(part: str) -> float:
        a, b = counts[1][part], counts[0][part]
        share = (a + b) / len(rows)
        return (a / documents[1] - b / documents[0]) / np.sqrt(
            share * (1 - share) * (1 / documents[0] + 1 / documents[1]) + 1e-12
        )

    favoured = [p for p, n in counts[1].items() if n >= 5 and surplus(p) > SURPLUS]
    common = [
        p for p, n in counts[0].most_common(2 * ORDINARY_PARTS) if n / documents[0] > counts[1][p] / documents[1] / 1.5
    ]
    toxic_content = _content(sorted(favoured, key=lambda p: (-len(p), p)))
    ordinary_content = _content(common[:ORDINARY_PARTS])
    scorer = Scorer(ToxicityModel(toxic_content, ordinary_content, (0.0,) * 5))
    x = np.array([scorer.features(text) for text, _, _ in rows])
    y = np.array([label for _, _, label in rows])
    size = np.array(stands_for)[y]
    weights, ridge = np.zeros(x.shape[1]), 1e-2 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (size * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (size * (y - p)) - ridge @ weights)
    return ToxicityModel(toxic_content, ordinary_content, tuple(weights.tolist()))


def training_rows(doc_id: str = "doc_id"):
    """Rows to learn from: those whose crc32 of the id as text is not 2 modulo 4; the others test."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 != 2


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> ToxicityModel:
    """Fit on about ``per_class`` labelled training documents of each class, drawn by a hash of their id.

    The draw is the only bound: it keeps what the fitting process holds independent of the input.  Each
    drawn document counts for as many as its class has for one drawn.
    Labels that are null, and labelled documents that are missing or have a null text, are left out.
    """
    known = labels.where("toxic in (0, 1)").where(training_rows()).select("doc_id", F.col("toxic").cast("int"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    shares = [min(1.0, per_class / max(counts.get(label, 1), 1)) for label in (0, 1)]
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["doc_id"])
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .where("text is not null")
        .select("text", "toxic")
        .toPandas()
    )
    return fit(rows["text"].tolist(), rows["toxic"].tolist(), (1 / shares[0], 1 / shares[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score``: 0 to 1, higher where toxic is likelier.

    Only the text decides; a null text counts as empty.  An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.score(t.as_py() or "") for t in batch.column(text_col)]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "score"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(found, pa.float64())],
                [*(batch.schema.names[i] for i in kept), "score"],
            )

    schema = docs.drop("score").withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(scored, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, rejected: float) -> DataFrame:
    """``docs`` without the rows whose text scores ``rejected`` or more; all columns are kept, whatever their names."""
    numbered = docs.toDF(*("text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)))
    kept = score_toxicity(numbered, model).where(F.col("score") < rejected)
    return kept.select(*numbered.columns).toDF(*docs.columns)
