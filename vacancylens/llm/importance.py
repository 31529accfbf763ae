"""Draw the documents of a corpus that look most like a target, by importance resampling.

Words are hashed to buckets.  A bucket that the target uses more than the corpus has a positive gain, and
a document's weight is the mean gain of its words.  Weights are exact integers from bit-sliced sums: the
counts of a document are planes of one bit per bucket, as are the gains of either sign, and each pair of
planes adds its common bits times a power of two.  The logarithm of a random number is added to each
weight, so the highest scores are a weighted draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.prefix import running_total
from vacancylens.session import materialize, new_work_dir

BUCKETS = 10_000
# Letters and digits, A-Z in lower case, and all that is not ASCII; any other byte parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
# Features whose bucket one worker remembers, the longest of them, and documents weighed at a time.
REMEMBERED = 500_000
LONGEST = 64
TOGETHER = 64


class Features:
    """Buckets of all runs of one to ``longest`` consecutive words of a text."""

    def __init__(self, longest: int, buckets: int):
        self.longest, self.buckets = longest, buckets
        self.known: dict[bytes, int] = {}

    def _bucket(self, feature: bytes) -> int:
        bucket = self.known.get(feature)
        if bucket is None:
            bucket = zlib.crc32(feature) % self.buckets
            if len(feature) <= LONGEST:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[feature] = bucket
        return bucket

    def __call__(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every feature."""
        words = (text or b"").translate(WORD_BYTES).split()
        parts = [np.fromiter(map(self._bucket, words), np.int32, len(words))]
        for n in range(2, self.longest + 1):
            runs = (b" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
            parts.append(np.fromiter(map(self._bucket, runs), np.int32))
        return len(words), np.concatenate(parts)


def bit_planes(rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray, shape: tuple[int, int]) -> Iterator[np.ndarray]:
    """Plane by plane, lowest first, the bits of ``counts``: a row of one bit per bucket for each of ``shape[0]`` rows."""
    width = -(-shape[1] // 64) * 64
    for bit in range(int(counts.max(initial=0)).bit_length()):
        plane, held = np.zeros((shape[0], width), bool), (counts >> bit) & 1 == 1
        plane[rows[held], buckets[held]] = True
        yield np.packbits(plane, axis=1).view(np.uint64)


class GainPlanes:
    """Gains by bucket as bit planes, those of positive gains apart from those of negative ones."""

    def __init__(self, gains: np.ndarray):
        self.buckets = len(gains)
        planes, factors, all_buckets = [], [], np.arange(len(gains))
        for sign in (1, -1):
            size = np.maximum(gains * sign, 0)
            for bit, plane in enumerate(bit_planes(np.zeros_like(all_buckets), all_buckets, size, (1, len(gains)))):
                planes.append(plane[0])
                factors.append(sign << bit)
        self.planes, self.factors = planes, np.array(factors, np.int64)

    def totals(self, features: list[np.ndarray]) -> np.ndarray:
        """The exact sum of the gains of each document's features."""
        rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
        keys, counts = np.unique(rows * self.buckets + np.concatenate(features), return_counts=True)
        out = np.zeros(len(features), np.int64)
        for bit, plane in enumerate(bit_planes(*np.divmod(keys, self.buckets), counts, (len(features), self.buckets))):
            for gains, factor in zip(self.planes, self.factors, strict=True):
                out += np.bitwise_count(plane & gains).sum(1, dtype=np.int64) * (factor << bit)
        return out


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = Features(longest, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(features(text.as_py())[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = texts.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most ``buckets`` rows
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandfold logarithm of how much likelier the target is to use each bucket, smoothed by one, floored."""
    size, target_size = float(corpus.sum()) + len(corpus), float(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * target_size))) for s, t in pairs], np.int64)


def weigh_documents(
    docs: DataFrame, gains: np.ndarray, longest: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the floored mean gain of each document's features, 0 without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, planes = Features(longest, len(gains)), GainPlanes(gains)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                words, found = zip(*(features(text.as_py()) for text in part.column(1)), strict=True)
                sizes = np.array([len(f) for f in found])
                columns = [pa.array(words, pa.int64()), pa.array(sizes), pa.array(planes.totals(found) // np.maximum(sizes, 1))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary"))
    return source.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def with_noise(weighed: DataFrame, seed: int) -> DataFrame:
    """Add ``score``: the weight plus Gumbel noise, in thousandths, drawn from the seed and the id."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))


def rank_highest(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` from 1 to the ``percent`` highest scores of rows with enough words; null for all others.

    Rows are counted by score first.  Scores are integers in a narrow range, and the noise spreads equal
    weights over thousands of them, so rows are put in order within one score only.
    """
    enough = F.col("n_words") >= least_words
    counted = scored.where(enough).groupBy((-F.col("score")).alias("_below")).agg(F.count(F.lit(1)).alias("_n"))
    before = running_total(counted, "_below", "_n", "_up_to", 1024)
    places = before.select((-F.col("_below")).alias("score"), (F.col("_up_to") - F.col("_n")).alias("_before"))
    drawn = scored.where(enough).count() * percent // 100
    placed = scored.join(places.where(F.col("_before") < drawn), "score", "left").withColumn(
        "_before", F.when(enough, F.col("_before"))
    )
    in_score = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    rank = F.col("_before") + F.row_number().over(in_score)
    ranked = placed.where("_before is not null").withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.where("_before is null").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, by likeness to the texts of ``target``.

    Returns ``(doc_id, n_words, n_features, weight, score, rank)`` for every row; ``rank`` is null for
    those not drawn.  Null and empty texts have no features and weigh 0; ties go to the smaller id, null
    last; each of several equal rows has a rank of its own; an empty target or corpus counts as holding
    every bucket equally; other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = materialize(with_noise(weigh_documents(docs, gains, longest), seed), new_work_dir(docs.sparkSession, "weights"))
    return rank_highest(weighed, percent, least_words)
