"""Find licences that documents name or quote, by voting on diagonals.

Every run of ``k`` words of a document is hashed and joined to the places of the same run in the
templates.  Hits of one quotation share a diagonal, the distance between the place in the document and
the place in the template; an edit moves the rest of the quotation to a neighbouring one.  Diagonals with
enough hits are merged with their neighbours, and the words there are compared with the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancylens.llm.importance import WORD_BYTES
from vacancylens.session import materialize, new_work_dir

# Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# More phrases that are found word for word.
OTHER_PHRASES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
}
# The customary notices, which are found with edits too.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license you may obtain a copy of the license at": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
    "distributed with this file": "mpl",
}
# Templates with fewer words must match exactly; others may differ in one of five words.
LEAST_NOTICE = 20
EDITS = 0.2
# Words in a hashed run, for templates of either kind.
PHRASE_RUN, NOTICE_RUN = 2, 4
# Words of documents handed back to Spark at a time, and hashes of runs that one worker remembers.
WORDS_TOGETHER = 1_000_000
REMEMBERED = 500_000


@dataclass(frozen=True)
class Template:
    """A phrase or notice of lower-case words, and the label that it stands for."""

    text: str
    label: str
    base: bool = False

    @property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @property
    def exact(self) -> bool:
        return len(self.words) < LEAST_NOTICE

    @property
    def run(self) -> int:
        return PHRASE_RUN if self.exact else NOTICE_RUN

    @property
    def edits(self) -> int:
        return 0 if self.exact else int(len(self.words) * EDITS)

    @property
    def least_votes(self) -> int:
        """Hits that are left after the most edits allowed, each of which can spoil a whole run."""
        return max(1, len(self.words) - self.run + 1 - self.edits * self.run)


TEMPLATES = (
    *(Template(text, label, True) for text, label in PHRASES.items()),
    *(Template(text, label) for text, label in (OTHER_PHRASES | NOTICES).items()),
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class RunHashes:
    """Hashes of all runs of ``k`` words, from the hashes of the words."""

    def __init__(self) -> None:
        self.known: dict[bytes, bytes] = {}

    def __call__(self, words: list[bytes], k: int) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh64_digest(word)
        joined = b"".join(map(self.known.__getitem__, words))
        digest = xxhash.xxh64_intdigest
        return [digest(joined[i : i + 8 * k]) - (1 << 63) for i in range(0, len(joined) - 8 * k + 8, 8)]


def template_places(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """``(run, template, place)``: where each run of words stands in each template."""
    hashes = RunHashes()
    rows = [(run, i, place) for i, t in enumerate(templates) for place, run in enumerate(hashes(t.words, t.run))]
    return spark.createDataFrame(rows, "run long, template int, place int")


def run_hashes(keyed: DataFrame) -> DataFrame:
    """``(doc_id, digest, size, runs)``: all hashed runs of ``size`` words of each row of ``(doc_id, digest, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RunHashes()
        names, kinds = ["doc_id", "digest", "size", "runs"], [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            rows, size = [], 0
            for doc_id, digest, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                words = words_of(text.as_py())
                rows += [(doc_id, digest, k, hashes(words, k)) for k in (PHRASE_RUN, NOTICE_RUN)]
                size += len(words)
                if size > WORDS_TOGETHER:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    return keyed.mapInArrow(run, "doc_id long, digest long, size int, runs array<long>")


def voted_spans(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """``(doc_id, digest, template, start)``: diagonals of each document that enough hits vote for.

    ``start`` is the place in the document where the template's first word would stand.
    """
    spark = docs.sparkSession
    places = template_places(spark, templates)
    facts = [(i, t.least_votes, t.edits) for i, t in enumerate(templates)]
    rules = spark.createDataFrame(facts, "template int, least_votes int, edits int")
    runs = run_hashes(docs).select("doc_id", "digest", F.posexplode("runs").alias("at", "run"))
    # Both tables of templates have a few hundred rows, whatever the size of the corpus.
    hits = runs.join(F.broadcast(places), "run").select("doc_id", "digest", "template", (F.col("at") - F.col("place")).alias("diagonal"), "place")
    # Rows that repeat vote alike; each place of a template votes once.
    votes = hits.groupBy("doc_id", "digest", "template", "diagonal").agg(F.count_distinct("place").alias("votes"))
    along = Window.partitionBy("doc_id", "digest", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("edits")
    merged = (
        votes.join(F.broadcast(rules), "template")
        .withColumn("apart", F.coalesce(apart.cast("int"), F.lit(1)))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("doc_id", "digest", "template", "span", "least_votes")
        .agg(F.sum("votes").alias("votes"), F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("start"))
    )
    return merged.where("votes >= least_votes").select("doc_id", "digest", "template", "start")


def best_fit(template: list[bytes], words: list[bytes]) -> tuple[int, int, int]:
    """``(start, end, edits)`` of the part of ``words`` that becomes the template with the fewest words changed."""
    row = [(0, j) for j in range(len(words) + 1)]  # edits so far, and where the part begins
    for i, expected in enumerate(template, 1):
        before, row[0] = row[0], (i, 0)
        for j, word in enumerate(words, 1):
            change = before[0] + (word != expected), before[1]
            before = row[j]
            row[j] = min(change, (before[0] + 1, before[1]), (row[j - 1][0] + 1, row[j - 1][1]))
    edits, start, end = min((edits, start, end) for end, (edits, start) in enumerate(row))
    return start, end, edits


def verify(template: Template, words: list[bytes], start: int) -> tuple[int, int, float] | None:
    """``(start, words, share of the template that is unchanged)`` of the quotation near ``start``, if it is one."""
    expected = template.words
    if template.exact:
        return (start, len(expected), 1.0) if start >= 0 and words[start : start + len(expected)] == expected else None
    begin = max(0, start - template.edits)
    first, end, edits = best_fit(expected, words[begin : start + len(expected) + template.edits])
    return (begin + first, end - first, 1 - edits / len(expected)) if edits <= template.edits else None


def find_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The licences that each document names or quotes: ``(doc_id, n_words, found)``.

    ``found`` lists ``(label, base, start, words, score)`` in order of place: the label, whether it is a
    phrase that always counts, the place and length in words, and the share of the template that stands
    unchanged.  Words are runs of letters and digits, A-Z in lower case; characters that are not ASCII
    count as letters.  Phrases match exactly; notices may differ in one of five words.  Null and empty
    texts have no words; repeated rows each get the same findings, and null ids are kept; other columns
    are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"), text.cast("binary").alias("text"))
    # Written once, so that a small table of spans is joined without moving the texts.
    spans = materialize(voted_spans(keyed, templates), new_work_dir(spark, "license-spans"))
    same = ["doc_id", "digest"]
    by_document = spans.groupBy(same).agg(F.collect_list(F.struct("template", "start")).alias("spans"))
    candidates = _join_by(keyed, by_document, same, "inner").select("doc_id", "digest", "text", "spans")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, listed in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                words, verified = words_of(text.as_py()), []
                for span in listed:
                    template = templates[span["template"]]
                    if hit := verify(template, words, span["start"]):
                        verified.append((template.label, template.base, *hit))
                found.append([dict(zip(fields, v, strict=True)) for v in sorted(verified, key=lambda v: (v[2], v))])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], [*same, "found"])

    fields = ["label", "base", "start", "words", "score"]
    kind = pa.list_(pa.struct(list(zip(fields, [pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64()], strict=True))))
    found_type = "array<struct<label string, base boolean, start long, words long, score double>>"
    verified = candidates.mapInArrow(check, f"doc_id long, digest long, found {found_type}").dropDuplicates(same)
    counted = keyed.select(*same, F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"))
    return _join_by(counted, verified, same, "left").select(
        "doc_id", "n_words", F.coalesce("found", F.array().cast(found_type)).alias("found")
    )


def _join_by(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join on columns that may be null, keeping those of the left side."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return left.join(renamed, condition, how).drop(*[f"_{c}" for c in columns])
