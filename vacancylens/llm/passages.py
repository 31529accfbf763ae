"""Passages that documents share, found by chaining common seeds, and their removal.

Seeds are runs of words picked by their hash so that every shared run of ``WINDOW + SEED - 1`` words
holds at least one common seed.  Each occurrence of a seed is matched with its first occurrence (the
lowest document id), so a passage in n documents gives n - 1 matches, not n * n.  As earlier documents
may hold pieces of a passage, whole runs of the least length are matched with their first holder too.
Seeds that no passage covers then are matched with every other earlier holder until a passage covers them:
two seeds near each other in both documents make a pair, as a chain has no fewer, and few pairs are common.
A passage goes on behind its last match while the words are equal, so few seeds of near copies stay uncovered.

Matches of two documents that lie on one diagonal are joined to fragments, and fragments are chained in
text order, gaps costing.  Of each document a sketch is kept with one byte for every word; the stretches
between and around the matches of a chain are aligned by these bytes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.session import discard, materialize, new_work_dir

SEED = 5
WINDOW = 16
# A chain ends at a gap of more words; a gap costs this much a word against SEED for a match.
LONGEST_GAP = 40
# What an exact run can gain at an end of a chain: one without a common seed is shorter than this.
REACH = WINDOW + SEED
# Words around a chain in which its passage may go on: the seeds there may have other first holders.
AROUND = 150
GAP_COST = 0.1
# Hashes of words that one worker remembers.
REMEMBERED = 250_000
# Texts from which passages are cut at a time.
TEXTS_TOGETHER = 500
# Matches chained in one group.
MATCHES_PER_LOT = 100_000
# Uncovered pairs of seeds are matched with their first holder, then with this many times more at each step.
WIDENING = 8
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pick_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the seeds of a text, given the hashes of its words."""
    n = len(words) - SEED + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = words[:n].copy()
    for i in range(1, SEED):
        runs = runs * MULTIPLIER + words[i : n + i]
    runs ^= runs >> np.uint64(32)
    runs *= MULTIPLIER
    window = min(WINDOW, n)
    views = np.lib.stride_tricks.sliding_window_view(runs, window)
    at = np.unique(views.argmin(1) + np.arange(len(views)))
    return runs[at], at


def sketches(docs: DataFrame) -> DataFrame:
    """``(doc_id, marks, seeds, places)``: a byte for each word, and the seeds with their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = (text.as_py() or b"").lower().split()
                if len(known) > REMEMBERED:
                    known = {}
                for word in set(words).difference(known):
                    known[word] = xxhash.xxh64_intdigest(word)
                hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                seeds, places = pick_seeds(hashes)
                rows.append(((hashes >> np.uint64(56)).astype(np.uint8).tobytes(), seeds.view(np.int64), places))
            marks, seeds, places = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [
                batch.column(0),
                pa.array(marks, pa.binary()),
                pa.array(seeds, pa.list_(pa.int64())),
                pa.array(places, pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "marks", "seeds", "places"])

    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return source.mapInArrow(run, "doc_id long, marks binary, seeds array<long>, places array<int>")


def common_stretches(shared: DataFrame, length: int) -> DataFrame:
    """``(doc_id, at, runs, stretch)``: where ``runs`` runs of ``length`` words begin one after the other, and their hash.

    ``shared`` has the columns ``doc_id``, ``marks`` and ``places``, the positions of the seeds that
    other documents have as well.  A common run has such a seed in each window that lies within it.
    Stretches part behind each of these seeds, so copies of a long text have the same ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = length - SEED - WINDOW + 2
        names = ["doc_id", "at", "runs", "stretch"]
        for batch in batches:
            ids, places, counts, hashes = [], [], [], []
            for doc_id, marks, seeds in zip(*batch.columns, strict=True):
                doc_id, marks, seeds = doc_id.as_py(), marks.as_py(), seeds.values.to_numpy()
                if len(marks) < length:
                    continue
                seen = np.zeros(len(marks) - SEED + 2, np.int64)
                seen[seeds + 1] = 1
                seen = seen.cumsum()
                covered = np.concatenate([[0], (seen[WINDOW:] > seen[:-WINDOW]).cumsum()])
                starts = np.flatnonzero(covered[windows:] - covered[:-windows] == windows)
                if not len(starts):
                    continue
                parted = (np.diff(starts) > 1) | (np.diff(seen[starts]) > 0)
                borders = np.concatenate([[0], np.flatnonzero(parted) + 1, [len(starts)]])
                first, runs = starts[borders[:-1]], np.diff(borders)
                ids.append(np.full(len(first), doc_id))
                places.append(first)
                counts.append(runs)
                ends = first + runs + length - 1
                hashes += [xxhash.xxh64_intdigest(marks[p:q]) for p, q in zip(first.tolist(), ends.tolist(), strict=True)]
            if ids:
                at, runs = (np.concatenate(c).astype(np.int32) for c in (places, counts))
                columns = [np.concatenate(ids), at, runs, np.array(hashes, np.uint64).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return shared.select("doc_id", "marks", "places").mapInArrow(run, "doc_id long, at int, runs int, stretch long")


def whole_runs(stretches: DataFrame, length: int) -> DataFrame:
    """``(doc_id, at, stretch, nth, run)``: hashes of all runs of ``length`` words of stretches, given their ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(3).to_pylist()
            counts = np.array([len(w) - length + 1 for w in words], np.int64)
            nth = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
            doc_id, at, stretch = (np.repeat(batch.column(i).to_numpy(), counts) for i in range(3))
            hashes = [xxhash.xxh64_intdigest(w[i : i + length]) for w in words for i in range(len(w) - length + 1)]
            columns = [doc_id, (at + nth).astype(np.int32), stretch, nth.astype(np.int32), np.array(hashes, np.uint64).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "at", "stretch", "nth", "run"])

    source = stretches.select("doc_id", "at", "stretch", "words")
    return source.mapInArrow(run, "doc_id long, at int, stretch long, nth int, run long")


def run_matches(marks: DataFrame, places: DataFrame, length: int, scratch: str) -> DataFrame:
    """Matches of all runs of ``length`` words with the first document that has the whole run.

    Equal stretches have equal runs, so the runs of a stretch are looked up once, for its first holder.
    Runs that follow each other share their steps, so a long passage gives one match a step.
    """
    stretches = materialize(common_stretches(marks.join(places, "doc_id"), length), f"{scratch}/stretches")
    held = stretches.groupBy("stretch").agg(F.min(F.struct("doc_id", "at", "runs")).alias("first"))
    words = F.substring(F.col("marks"), F.col("at") + 1, F.col("runs") + length - 1).alias("words")
    runs = whole_runs(held.select("stretch", "first.*").join(marks, "doc_id").select("doc_id", "at", "stretch", words), length)
    runs = runs.repartition("run")
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("source"))
    sources = (
        runs.select("run", "stretch", "nth")
        .join(first, "run")
        .groupBy("stretch", F.col("source.doc_id").alias("source_id"), (F.col("source.at") - F.col("nth")).alias("source_at"))
        .agg(F.min("nth").alias("low"), F.max("nth").alias("high"))
    )
    low, high = F.col("at") + F.col("low"), F.col("at") + F.col("high") + length - SEED
    steps = F.sequence(F.ceil(low / WINDOW).cast("int") * WINDOW, high, F.lit(WINDOW))
    return (
        stretches.join(sources, "stretch")
        .where("doc_id > source_id")
        .select("doc_id", "source_id", "at", "low", "high", (F.col("source_at") - F.col("at")).alias("shift"))
        .repartition("doc_id")
        .select("doc_id", "source_id", "shift", F.explode(steps).alias("at"))
        .distinct()
        .select("doc_id", "source_id", "at", (F.col("at") + F.col("shift")).alias("source_at"))
    )


def with_first_holder(places: DataFrame, key: str) -> DataFrame:
    """``places (doc_id, at, key)`` of keys that several documents have, with the first one as ``source``.

    The places are dealt out by key once, for both the search of the first ones and the join.
    """
    places = places.repartition(key)
    first = places.groupBy(key).agg(F.min(F.struct("doc_id", "at")).alias("source"), F.max("doc_id").alias("last_id"))
    return places.join(first.where("last_id > source.doc_id").select(key, "source"), key)


class Fragment:
    """Matches of two documents on one diagonal, none far from the next: where they begin and end."""

    __slots__ = ("x", "y", "score", "link")

    def __init__(self, x: list[int], y: list[int]):
        self.x, self.y = x, y
        self.score = SEED * len(x) - GAP_COST * 2 * (x[-1] - x[0])
        self.link: Fragment | None = None


def link_fragments(fragments: list[Fragment]) -> None:
    """Give each fragment the chain that ends best with it: both positions rise, matches score and gaps cost.

    A Fenwick tree over the ranks of the ends in the second document keeps the best chain so far; as the
    gap cost is linear, an end is stored with the cost of its own position taken back.
    """
    ranks = sorted({f.y[-1] for f in fragments})
    tree: list[tuple[float, Fragment | None]] = [(0.0, None)] * (len(ranks) + 1)
    ended, k = sorted(fragments, key=lambda f: f.x[-1]), 0
    for fragment in sorted(fragments, key=lambda f: f.x[0]):
        while ended[k].x[-1] < fragment.x[0]:
            done, k = ended[k], k + 1
            slot, value = bisect_left(ranks, done.y[-1]) + 1, done.score + GAP_COST * (done.x[-1] + done.y[-1])
            while slot < len(tree):
                if tree[slot][1] is None or value > tree[slot][0]:
                    tree[slot] = value, done
                slot += slot & -slot
        slot, best = bisect_left(ranks, fragment.y[0]), (0.0, None)
        while slot:
            if tree[slot][1] is not None and (best[1] is None or tree[slot][0] > best[0]):
                best = tree[slot]
            slot &= slot - 1
        gain = best[0] - GAP_COST * (fragment.x[0] + fragment.y[0])
        if best[1] is not None and gain > 0:
            fragment.score, fragment.link = fragment.score + gain, best[1]


def chains(fragments: list[Fragment]) -> Iterator[tuple[list[int], list[int]]]:
    """Matches of each chain of two documents, the best first; each fragment is in one, and long gaps part them.

    A chain is left out if better ones cover its places: words that repeat match on many diagonals.
    """
    if len(fragments) > 1:
        link_fragments(fragments)
    used: set[int] = set()
    placed: set[int] = set()
    for last in sorted(fragments, key=lambda f: -f.score):
        chain, at = [], last
        while at is not None and id(at) not in used:
            used.add(id(at))
            chain.append(at)
            at = at.link
        places = {place // WINDOW for fragment in chain for place in fragment.x}
        if places <= placed:
            continue
        placed |= places
        x: list[int] = []
        y: list[int] = []
        for fragment in reversed(chain):
            if x and max(fragment.x[0] - x[-1], fragment.y[0] - y[-1]) > LONGEST_GAP:
                yield x, y
                x, y = [], []
            x.extend(fragment.x)
            y.extend(fragment.y)
        if x:
            yield x, y


def chain_lot(lot: pa.Table, least_words: int) -> pa.Table:
    """``(doc_id, source_id, x, y)``: the chains of all pairs of documents in a table of matches."""
    names = ("doc_id", "source_id", "at", "source_at")
    doc, source, x, y = (lot.column(n).to_numpy().astype(np.int64) for n in names)
    diagonal = x - y
    order = np.lexsort((x, diagonal, source, doc))
    doc, source, x, y, diagonal = (a[order] for a in (doc, source, x, y, diagonal))
    pair = np.concatenate([[True], (doc[1:] != doc[:-1]) | (source[1:] != source[:-1])])
    fresh = pair | np.concatenate([[True], (diagonal[1:] != diagonal[:-1]) | (x[1:] != x[:-1])])
    doc, source, x, y, diagonal, pair = (a[fresh] for a in (doc, source, x, y, diagonal, pair))
    # Most pairs share a seed or two by chance: too little for a passage, even if its ends gain all they can.
    starts = np.flatnonzero(pair)
    spread = np.maximum.reduceat(x, starts) - np.minimum.reduceat(x, starts) if len(x) else x
    wide = spread + 2 * REACH >= least_words
    ends = np.append(starts[1:], len(x))[wide].tolist()
    cuts = pair | np.concatenate([[True], (diagonal[1:] != diagonal[:-1]) | (x[1:] - x[:-1] > WINDOW)])
    found = []
    for a, b in zip(starts[wide].tolist(), ends, strict=True):
        borders = [*(np.flatnonzero(cuts[a:b]) + a).tolist(), b]
        xs, ys = x[a:b].tolist(), y[a:b].tolist()
        fragments = [Fragment(xs[i - a : j - a], ys[i - a : j - a]) for i, j in zip(borders, borders[1:], strict=False)]
        for chain_x, chain_y in chains(fragments):
            if len(chain_x) > 1 and chain_x[-1] - chain_x[0] + 2 * REACH >= least_words:
                found.append((int(doc[a]), int(source[a]), chain_x, chain_y))
    columns = list(zip(*found, strict=True)) or [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "source_id", "x", "y"])


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return n if a[:n] == b[:n] else next(i for i in range(n) if a[i] != b[i])


def equal_words(a: bytes, b: bytes) -> int:
    """Words that the best alignment of two short stretches leaves equal."""
    if a == b:
        return len(a)
    row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], diagonal + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def extension(a: bytes, b: bytes, least_equal: float, closing: int) -> tuple[int, int, int]:
    """``(words of a, words of b, equal words)`` of the longest common beginning, edits included.

    At least ``least_equal`` of its words are equal, and after an edit it ends with ``closing`` equal words.
    """
    same = common_prefix(a, b)
    best = same, same, same
    a, b = a[same:], b[same:]
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        diagonal = 0
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], diagonal + 1 if x == y else max(row[j], row[j - 1])
            if x == y and i >= closing <= j and a[i - closing : i] == b[j - closing : j]:
                found = same + i, same + j, same + row[j]
                if found[2] >= least_equal * max(found[:2]) and (found[0], found[2], -found[1]) > (best[0], best[2], -best[1]):
                    best = found
    return best


def whole_end(a: bytes, b: bytes, size: int, least_equal: float, closing: int) -> tuple[tuple[int, int, int], tuple[int, int, int]]:
    """The ``extension`` within ``size`` words, and all of it: while it fills the words looked at, it goes on behind them."""
    near = last = extension(a[:size], b[:size], least_equal, closing)
    i, j, same = near
    while max(last[:2]) > size - SEED:
        size = REACH
        last = extension(a[i : i + size], b[j : j + size], least_equal, closing)
        i, j, same = i + last[0], j + last[1], same + last[2]
    return near, (i, j, same)


def align(
    a: bytes, b: bytes, x: list[int], y: list[int], least_words: int, least_equal: float, equal: list[int] | None = None
) -> Iterator[tuple[int, int, int, int, float]]:
    """``(start, words, start, words, share of equal words)`` of the passages of a chain within ``a`` and ``b``.

    A chain with too few equal words is parted at the gap that has the most unequal ones.  A single equal
    word after an edit may be chance, so it ends a passage only if that is too short without.  ``equal``
    are the equal words between the matches, if known.
    """
    gaps = list(zip(x, x[1:], y, y[1:], strict=False))
    if equal is None:
        equal = [equal_words(a[i:j], b[k:m]) for i, j, k, m in gaps]
    ends, inner, share = 2 * REACH + SEED, max(x[-1] - x[0], y[-1] - y[0]), 0.0
    # Without a chance even if both ends gain all they can, the ends need no look.
    for closing in (2, 1) if sum(equal) + ends >= least_equal * (inner + ends) else ():
        before, whole_before = whole_end(a[: x[0]][::-1], b[: y[0]][::-1], REACH, least_equal, closing)
        after, whole_after = whole_end(a[x[-1] :], b[y[-1] :], REACH + SEED, least_equal, closing)
        # Long equal ends must not make up for unequal words between the matches.
        share = (before[2] + sum(equal) + after[2]) / max(x[-1] - x[0] + before[0] + after[0], y[-1] - y[0] + before[1] + after[1])
        if share >= least_equal:
            before, after = whole_before, whole_after
        start, source = x[0] - before[0], y[0] - before[1]
        words, source_words = x[-1] + after[0] - start, y[-1] + after[1] - source
        share = (before[2] + sum(equal) + after[2]) / max(words, source_words)
        if words >= least_words:
            break
    if share >= least_equal:
        if words >= least_words:
            yield start, words, source, source_words, share
    elif len(x) > 2:
        unequal = [max(j - i, m - k) - same for (i, j, k, m), same in zip(gaps, equal, strict=True)]
        cut = unequal.index(max(unequal)) + 1
        for part, known in ((slice(cut), equal[: cut - 1]), (slice(cut, None), equal[cut:])):
            if len(x[part]) > 1 and x[part][-1] - x[part][0] + 2 * REACH >= least_words:
                yield from align(a, b, x[part], y[part], least_words, least_equal, known)


def aligned_passages(matches: DataFrame, marks: DataFrame, least_words: int, least_equal: float) -> DataFrame:
    """The passages that the chains of ``matches (doc_id, source_id, at, source_at)`` stand for."""
    lots = matches.count() // MATCHES_PER_LOT + 1
    chained = (
        matches.withColumn("lot", F.pmod(F.xxhash64("doc_id", "source_id"), F.lit(lots)))
        .groupBy("lot")
        .applyInArrow(lambda lot: chain_lot(lot, least_words), "doc_id long, source_id long, x array<int>, y array<int>")
    )

    def stretch(places: str, name: str) -> list[Column]:
        """The words around a chain, and where they begin."""
        begin = F.greatest(F.element_at(places, 1) - AROUND, F.lit(0))
        length = F.element_at(places, -1) + AROUND - begin
        return [F.substring(F.col("marks"), begin + 1, length).alias(name), begin.alias(f"{name}_begin")]

    source = marks.withColumnRenamed("doc_id", "source_id")
    both = (
        chained.join(marks, "doc_id")
        .select("doc_id", "source_id", "x", "y", *stretch("x", "own"))
        .join(source, "source_id")
        .select("doc_id", "source_id", "x", "y", "own", "own_begin", *stretch("y", "other"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "words", "source_id", "source_start", "source_words", "equal"]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                a, b = r["own_begin"], r["other_begin"]
                x, y = [v - a for v in r["x"]], [v - b for v in r["y"]]
                for start, words, source, source_words, share in align(r["own"], r["other"], x, y, least_words, least_equal):
                    found.append((r["doc_id"], start + a, words, r["source_id"], source + b, source_words, share))
            columns = list(zip(*found, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return both.mapInArrow(
        compare, "doc_id long, start int, words int, source_id long, source_start int, source_words int, equal double"
    )


def matches_of(places: DataFrame) -> DataFrame:
    """Places that have a first holder, as matches with it; those of the first holder itself are left out."""
    return places.where("doc_id > source.doc_id").select(
        "doc_id", F.col("source.doc_id").alias("source_id"), "at", F.col("source.at").alias("source_at")
    )


def seed_pairs(places: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, at, next_at, pair, open)``: each seed with those that may end a chain with it, or lead on.

    ``places`` has the columns ``doc_id``, ``at``, ``seed``, ``open`` and ``lead``; one listed twice is open if
    either is.  Each pair has a lead, a seed that is open in some document.  Two seeds too close for a passage
    of ``least_words`` need a third one, so their pair is not open; others are if one of the seeds is.  Where
    words repeat over and over, a seed counts once in ``WINDOW`` words.
    """
    apart = min(least_words - 2 * REACH, WINDOW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "at", "next_at", "pair", "open"]
        for batch in batches:
            for doc_id, held in zip(*batch.columns, strict=True):
                last: dict[int, int] = {}
                kept = []
                for place, seed, closed, lead in zip(*(c.to_pylist() for c in held.values.flatten()), strict=True):
                    if place - last.get(seed, -WINDOW) >= WINDOW:
                        last[seed] = place
                        kept.append((place, seed, not closed, lead))
                at, seeds, is_open, leads = (np.array(c) for c in zip(*kept, strict=True))
                # All pairs i < j with at most two gaps between them.
                counts = np.searchsorted(at, at + 2 * LONGEST_GAP, "right") - np.arange(len(at)) - 1
                i = np.repeat(np.arange(len(at)), counts)
                j = i + 1 + np.arange(len(i)) - np.repeat(counts.cumsum() - counts, counts)
                led = leads[i] | leads[j]
                i, j = i[led], j[led]
                pairs = (seeds[i].view(np.uint64) * MULTIPLIER + seeds[j].view(np.uint64)) * MULTIPLIER
                opened = (is_open[i] | is_open[j]) & (at[j] - at[i] >= apart)
                columns = [np.full(len(i), doc_id.as_py()), at[i].astype(np.int32), at[j].astype(np.int32), pairs.view(np.int64), opened]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    once = F.struct("at", "seed", (~F.col("open")).alias("closed"), "lead")  # the open one of two is the first
    listed = places.groupBy("doc_id").agg(F.sort_array(F.collect_list(once)).alias("held")).where(F.size("held") > 1)
    return listed.mapInArrow(run, "doc_id long, at int, next_at int, pair long, open boolean")


def with_spans(places: DataFrame, found: DataFrame) -> DataFrame:
    """``places`` with the list ``spans`` of the passages of ``found`` in the same document."""
    return places.join(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("spans")), "doc_id", "left")


def spanned(first: Column, last: Column) -> Column:
    """Whether one of ``spans`` holds all words from ``first`` to ``last``."""
    return F.coalesce(F.exists("spans", lambda s: (s["start"] <= first) & (last < s["start"] + s["words"])), F.lit(False))


def uncovered(places: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """``places`` of which a word that ``columns`` name lies in no passage of ``found``."""
    covered = reduce(Column.__and__, (spanned(F.col(c), F.col(c)) for c in columns))
    return with_spans(places, found).where(~covered).drop("spans")


def ranked_pairs(common: DataFrame, found: DataFrame, least_words: int, scratch: str) -> DataFrame:
    """Pairs of seeds that are uncovered in a document and stand in an earlier one, their holders numbered by id.

    Inside a verbatim copy a holder has nothing that the earlier one lacks, so it is left out.  One copy must
    hold both seeds: where two copies meet, the pair is in neither of the earlier documents.
    """
    seed = F.xxhash64("source").alias("seed")
    left = uncovered(common.where("doc_id > source.doc_id"), found, "at").select("doc_id", "at", seed)
    left = materialize(left, f"{scratch}/left")
    # Covered seeds near an uncovered one may begin or end a passage with it.
    part = F.floor(F.col("at") / (2 * LONGEST_GAP))
    around = left.select("doc_id", F.explode(F.array(part - 1, part, part + 1)).alias("part")).distinct()
    near = common.select("doc_id", seed, part.alias("part")).join(around, ["doc_id", "part"], "left_semi")
    wanted = left.select("seed", F.lit(True).alias("lead")).union(near.select("seed", F.lit(False)))
    wanted = wanted.groupBy("seed").agg(F.max("lead").alias("lead"))
    others = common.select("doc_id", "at", seed).join(wanted, "seed").select("doc_id", "at", "seed", F.lit(False).alias("open"), "lead")
    left = left.withColumns({"open": F.lit(True), "lead": F.lit(True)})
    pairs = with_spans(seed_pairs(left.union(others), least_words), found.where("equal = 1"))
    pairs = pairs.where(~spanned(F.col("at"), F.col("next_at") + SEED - 1)).drop("spans")
    pairs = materialize(pairs, f"{scratch}/pairs")
    ends = pairs.groupBy("pair").agg(F.min("doc_id").alias("first_id"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last_id"))
    order = Window.partitionBy("pair").orderBy("doc_id", "at")
    return pairs.join(ends.where("last_id > first_id").select("pair"), "pair").withColumn("rank", F.row_number().over(order))


def widest(found: DataFrame) -> DataFrame:
    """Passages without those that lie within another one of the same document."""
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("words"), "source_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.col("start") + F.col("words")).over(before)
    return found.withColumn("reached", reached).where("reached is null or start + words > reached").drop("reached")


def shared_passages(docs: DataFrame, least_words: int = 50, least_equal: float = 0.8) -> DataFrame:
    """Passages that a document shares with one of a lower id.

    Returns ``(doc_id, start, words, source_id, source_start, source_words, equal)``: places count words
    (runs of characters other than ASCII white space, A-Z ignoring case) from 0, ``equal`` is the share
    of equal words, at least ``least_equal``.  Repeats within one document are not reported.  Null and
    short texts share nothing; rows with a null id, and all rows of an id that repeats, are left out;
    other columns are not read.  ``least_words`` must be large enough for two seeds in every passage.
    """
    if least_words < 2 * (WINDOW + SEED):
        raise ValueError(f"least_words must be at least {2 * (WINDOW + SEED)}")
    spark = docs.sparkSession
    scratch = new_work_dir(spark, "passage-search")
    sketch = materialize(sketches(docs), f"{scratch}/sketches")
    repeated = sketch.groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = sketch.join(repeated, "doc_id", "left_anti")
    marks = single.select("doc_id", "marks")
    seeds = single.select("doc_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "doc_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("at")
    )
    common = materialize(with_first_holder(seeds, "seed").drop("seed"), f"{scratch}/seeds-1")

    places = common.groupBy("doc_id").agg(F.collect_list("at").alias("places")).where(F.size("places") > 1)
    whole = materialize(run_matches(marks, places, least_words, scratch), f"{scratch}/runs")
    matches = matches_of(common).union(whole)
    found = materialize(aligned_passages(matches, marks, least_words, least_equal), f"{scratch}-1")
    pairs = materialize(ranked_pairs(common, found, least_words, scratch), f"{scratch}/ranked")
    marks = materialize(marks.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi"), f"{scratch}/marks")
    left, done, more, step = pairs.where("open and rank > 1"), 0, 1, 2
    while not left.isEmpty():
        sources = pairs.where(F.col("rank").between(done + 1, done + more)).select(
            "pair", F.col("doc_id").alias("source_id"), F.col("at").alias("first"), F.col("next_at").alias("second")
        )
        both = F.array(F.struct("at", F.col("first").alias("source_at")), F.struct(F.col("next_at").alias("at"), F.col("second").alias("source_at")))
        matches = left.join(sources, "pair").where("doc_id > source_id").select("doc_id", "source_id", F.inline(both)).distinct()
        matches = materialize(matches, f"{scratch}/matches-{step}")
        latest = materialize(widest(aligned_passages(matches, marks, least_words, least_equal)), f"{scratch}-{step}")
        found = found.unionByName(latest)
        done, more = done + more, more * WIDENING
        left = materialize(uncovered(left.where(F.col("rank") > done + 1), latest, "at", "next_at"), f"{scratch}/left-{step}")
        step += 1
    discard(spark, scratch)
    # A later step may find a passage again.
    return found.groupBy(*(c for c in found.columns if c != "equal")).agg(F.max("equal").alias("equal"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words ``start`` to ``start + words`` of each span, and the space after them."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.start() for m in WORD.finditer(raw)] + [len(raw)]
    out, end = [], 0
    for start, words in sorted(spans):
        a, b = places[start], places[min(start + words, len(places) - 1)]
        out.append(raw[end : max(a, end)])
        end = max(end, b)
    return (b"".join(out) + raw[end:]).decode("utf-8", "surrogatepass")


def remove_shared_passages(docs: DataFrame, least_words: int = 50, least_equal: float = 0.8) -> DataFrame:
    """``docs`` with each shared passage left only in the document of the lowest id that has it.

    Documents of which no word remains are dropped; all others keep every column.  Rows with a null id,
    and rows whose id occurs more than once, are returned as they are.
    """
    spans = (
        shared_passages(docs, least_words, least_equal)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "words")).alias("_spans"))
    )
    marked = docs.join(spans, "doc_id", "left").select(*(docs[c] for c in docs.columns), spans["_spans"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_TOGETHER):
                batch = whole.slice(start, TEXTS_TOGETHER)
                at = batch.schema.names.index("text")
                texts, keep = batch.column(at).to_pylist(), []
                for i, spans in enumerate(batch.columns[-1].to_pylist()):
                    if spans:
                        texts[i] = cut_words(texts[i], [(s["start"], s["words"]) for s in spans])
                    keep.append(not spans or bool(texts[i].strip()))
                columns = batch.columns[:-1]
                columns[at] = pa.array(texts, batch.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array(keep))

    return marked.mapInArrow(cut, docs.schema)
