"""Document fingerprints: 128-bit SimHash in DataFrame expressions, and a search within a radius.

The terms of a text are its pairs of adjacent words.  Every occurrence votes with the hash of its
term, so a term weighs as often as it occurs; a bit is set if more than half of the votes set it.
Votes of two bits share one long, in lanes of 32 bits that no text can overflow.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.session import materialize, new_work_dir

BITS = 128
LANES = 0x0000000100000001
# The search cuts a fingerprint into blocks; a table compares some of them exactly.
BLOCKS = 8
BLOCK_BITS = BITS // BLOCKS


def _term_pairs(text: Column) -> Column:
    words = F.split(F.lower(text), r"\s+")
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, 2**31 - 1).alias("b"))


def vote(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys`` with the halves ``high`` and ``low`` of the fingerprint of ``text_col`` (not null).

    ``keys`` identify a row.  If ``texts`` is partitioned by one of them, nothing is shuffled.
    """
    terms = texts.select(*keys, F.explode(_term_pairs(F.col(text_col))).alias("t"))
    hashed = terms.select(*keys, F.xxhash64("t.a", "t.b").alias("high")).withColumn("low", F.xxhash64("high"))
    lanes = [
        F.sum(F.shiftrightunsigned(half, k).bitwiseAND(F.lit(LANES))).alias(f"{half}{k}")
        for half in ("high", "low")
        for k in range(32)
    ]
    votes = hashed.groupBy(*keys).agg(F.count("*").alias("votes"), *lanes)

    def half(name: str) -> Column:
        bits = F.lit(0).cast("long")
        for k in range(32):
            lane = F.col(f"{name}{k}")
            lower, upper = lane.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(lane, 32)
            bits = bits.bitwiseOR(F.shiftleft((2 * lower > F.col("votes")).cast("long"), k))
            bits = bits.bitwiseOR(F.shiftleft((2 * upper > F.col("votes")).cast("long"), k + 32))
        return bits

    return votes.select(*keys, half("high").alias("high"), half("low").alias("low"))


def differing_bits(a: tuple[str, str], b: tuple[str, str]) -> Column:
    return F.bit_count(F.col(a[0]).bitwiseXOR(F.col(b[0]))) + F.bit_count(F.col(a[1]).bitwiseXOR(F.col(b[1])))


def likeness(bits: Column) -> Column:
    """The cosine that so many differing bits suggest, not below 0."""
    return F.greatest(F.lit(0.0), F.cos(bits * F.lit(3.141592653589793 / BITS)))


def to_hex(high: str, low: str) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(F.col(c)), 16, "0") for c in (high, low)]))


def with_next(docs: DataFrame, blocks: int) -> DataFrame:
    """``(block, place, doc_id, text, next_text, guest)``: every text beside that of the next id.

    Ids are cut into ranges of similar size.  A range also gets the first document of the range that
    follows (after the last comes the first) as a guest, so the next text is found within the range
    and texts are shuffled once.  Null ids come first; rows that repeat an id follow one another.
    """
    ordered = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(2**63))).alias("at")
    ).withColumn("rank", F.col("at").cast("double"))
    cuts = sorted(set(ordered.approxQuantile("rank", [i / blocks for i in range(1, blocks)], 0.25 / blocks)))
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="rank", outputCol="block").transform(ordered)
    ranged = ranged.withColumn("block", F.col("block").cast("int")).drop("rank")
    firsts = ranged.groupBy("block").agg(F.min("at").alias("at"))
    # One row per range, so a window over all of them is small.
    every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hosts = firsts.select(
        "at", F.coalesce(F.lag("block").over(Window.orderBy("block")), F.max("block").over(every)).alias("host")
    )
    places = F.array(
        F.struct(F.col("block").alias("block"), F.lit(False).alias("guest")),
        F.struct(F.col("host").alias("block"), F.lit(True).alias("guest")),
    )
    placed = (
        ranged.join(F.broadcast(hosts), "at", "left")
        .withColumn("p", F.explode(F.when(F.col("host").isNull(), F.slice(places, 1, 1)).otherwise(places)))
        .select("doc_id", "text", "at", "p.block", "p.guest")
    )
    order = Window.partitionBy("block").orderBy("guest", "at", F.xxhash64("text"))
    return placed.select(
        "block",
        F.row_number().over(order).alias("place"),
        "doc_id",
        "text",
        F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"),
        "guest",
    )


def fingerprint_documents(docs: DataFrame, blocks: int = 64) -> DataFrame:
    """Fingerprints of all texts and of their edited versions, with the likeness of neighbours.

    The edited text has its last ``floor(n_chars / 2)`` code points replaced by the first as many of
    the next document's text.  Returns ``(doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, high, low)``, one row per document; null texts count
    as empty, and only ``doc_id`` and ``text`` are read.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half)
    )
    rows = with_next(docs, blocks).select(
        "block", "place", "doc_id", "guest", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited")
    )
    keys = ["block", "place", "doc_id", "guest", "n_chars", "edited_sha256", "version"]
    versions = rows.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).withColumn(
        "v", F.explode(F.array(*[F.struct(F.lit(i).alias("version"), F.col(c).alias("text")) for i, c in enumerate(("text", "edited"))]))
    )
    votes = vote(versions.select(*keys[:-1], "v.version", F.col("v.text").alias("text")), keys, "text")
    both = votes.groupBy(*keys[:-1]).agg(
        *[F.max(F.when(F.col("version") == i, F.col(c))).alias(f"{c}{i}") for i in (0, 1) for c in ("high", "low")]
    )
    order = Window.partitionBy("block").orderBy("place")
    both = both.withColumns({f"next_{c}": F.lead(f"{c}0").over(order) for c in ("high", "low")}).where("not guest")
    own = ("high0", "low0")
    return both.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        to_hex(*own).alias("fingerprint"),
        to_hex("high1", "low1").alias("edited_fingerprint"),
        likeness(differing_bits(own, ("high1", "low1"))).alias("near_edited"),
        likeness(differing_bits(own, ("next_high", "next_low"))).alias("near_next"),
        F.col("high0").alias("high"),
        F.col("low0").alias("low"),
    )


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 6) -> DataFrame:
    """``(high, low, n_near)``: per distinct query fingerprint, the rows of ``prints`` within the radius.

    Both tables have the columns ``high`` and ``low``.  ``radius`` differing bits touch at most as many
    blocks, so the fingerprints agree in the other ``BLOCKS - radius`` blocks; there is a table for each
    choice of so many blocks, keyed by them, and none of the fingerprints within the radius is missed.
    Copies are counted before the search and compared once.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")

    def block(i: int) -> Column:
        half = F.col("high" if i < BLOCKS // 2 else "low")
        return F.shiftrightunsigned(half, BLOCK_BITS * (i % (BLOCKS // 2))).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))

    keys = F.array(
        *[F.xxhash64(F.lit(n), *[block(i) for i in chosen]) for n, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - radius))]
    )
    asked = queries.select("high", "low").distinct().select(F.col("high").alias("q_high"), F.col("low").alias("q_low"), F.explode(keys).alias("key"))
    stored = prints.groupBy("high", "low").agg(F.count("*").alias("n")).select("high", "low", "n", F.explode(keys).alias("key"))
    near = asked.join(stored, "key").where(differing_bits(("q_high", "q_low"), ("high", "low")) <= radius)
    pairs = near.groupBy("q_high", "q_low", "high", "low").agg(F.max("n").alias("n"))
    counts = pairs.groupBy("q_high", "q_low").agg(F.sum("n").alias("n_near"))
    return counts.select(F.col("q_high").alias("high"), F.col("q_low").alias("low"), "n_near")


def fingerprint_report(docs: DataFrame, blocks: int = 64, every: int = 20) -> DataFrame:
    """``fingerprint_documents`` and, for ids divisible by ``every``, ``n_near``: the documents whose
    fingerprint is within six bits, the document itself included (null for other ids)."""
    prints = materialize(fingerprint_documents(docs, blocks), new_work_dir(docs.sparkSession, "fingerprints"))
    queried = F.col("doc_id") % every == 0
    near = within_radius(prints.where(queried), prints)
    asked = prints.where(queried).join(near, ["high", "low"])
    others = prints.where(~F.coalesce(queried, F.lit(False))).withColumn("n_near", F.lit(None).cast("long"))
    return asked.unionByName(others).drop("high", "low")
