"""Infilling, licences and importance resampling against plain Python over the same rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from vacancylens.llm import importance, infill, licenses, queries

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_infill(doc_id: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = sha(f"42:{doc_id}")
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_equals_slices_and_is_put_back(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é😀\n\t <PSM>\x1c") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += ["word " * 50_000, " " * 1000, "<P", "a<S", ">"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = infill.infill_documents(docs).cache()
    for r in out.collect():
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_infill(r.doc_id, texts[r.doc_id])
        assert r.output_sha256 == sha(r.output) and r.restored_sha256 == sha(texts[r.doc_id])
    assert {r.form for r in out.select("form").distinct().collect()} == {"plain", "spm", "psm"}
    assert {r.doc_id: r.text for r in infill.restore_documents(out).collect()} == dict(enumerate(texts))


def test_infill_of_odd_rows(odd_docs, no_docs):
    out = infill.infill_documents(odd_docs, rate=100)
    assert sorted(r.restored_sha256 for r in out.collect()) == sorted(sha(r.text or "") for r in odd_docs.collect())
    assert infill.infill_documents(no_docs).count() == 0
    for bad in (("<P>", "<P>", "<M>"), ("aba", "b", "c"), ("", "b", "c"), ("xy", "yz", "c")):
        with pytest.raises(ValueError):
            infill.infill_documents(odd_docs, sentinels=bad)


def phrase_places(text: str | None) -> list[tuple[int, str]]:
    words = WORD.findall(lower(text))
    return sorted(
        (i, label)
        for phrase, label in licenses.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_license_phrases_equal_a_plain_search(spark, tiny, odd, odd_docs):
    rng = random.Random(5)
    parts = "gnu general public license apache License, MIT CC-BY cc by-NC é 4.0 the all rights reserved".split()
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 200))) for _ in range(400)] + ["cc by " * 20_000]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for docs in (made, odd_docs, *(spark.read.parquet(f"{d}/documents.parquet") for d in (tiny, odd))):
        found = licenses.find_licenses(docs)
        have = Counter((r.doc_id, r.n_words, tuple((f.start, f.label) for f in r.found if f.base)) for r in found.collect())
        want = Counter((r.doc_id, len(WORD.findall(lower(r.text))), tuple(phrase_places(r.text))) for r in docs.collect())
        assert have == want


def test_edited_notices_are_found_where_they_stand(spark):
    rng, texts, places = random.Random(6), [], []
    notices = [t for t in licenses.TEMPLATES if not t.exact]
    for i in range(300):
        template = notices[i % len(notices)]
        words = [w.decode() for w in template.words]
        for _ in range(i % (template.edits + 1)):
            at = rng.randrange(1, len(words) - 1)
            words[at : at + 1] = rng.choice(([], ["other"], [words[at], "more"]))
        before = ["filler", "text"] * rng.randint(0, 50)
        places.append((template.label, len(before)))
        texts.append(" ".join([*before, *words, *["end"] * rng.randint(0, 9)]))
    # Two of five words changed is no quotation.
    broken = [" ".join("x" if i % 5 in (1, 3) else w.decode() for i, w in enumerate(t.words)) for t in notices]
    docs = spark.createDataFrame(list(enumerate(texts + broken)), "doc_id long, text string")
    found = {r.doc_id: [(f.label, f.start) for f in r.found if f.words >= 15] for r in licenses.find_licenses(docs).collect()}
    for i, place in enumerate(places):
        assert place in found[i], texts[i]
    assert not any(found[len(texts) + i] for i in range(len(broken)))


def test_license_report_and_empty_tables(spark, tiny, no_docs):
    rows = queries.document_licenses(spark, tiny).collect()
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert (r.n_base > 0) == (r.first_word is not None) and 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")
    assert any(r.n_base for r in rows)
    assert licenses.find_licenses(no_docs).count() == 0


def plain_resample(docs: list[tuple], target: list[str], longest: int, percent: int, least_words: int) -> dict:
    def features(text: str | None) -> tuple[int, list[int]]:
        words = WORD.findall(lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    own = {doc_id: features(text) for doc_id, text in docs}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for text in target for b in features(text)[1])
    size, target_size = s.total() + 10_000, t.total() + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * target_size))) for b in range(10_000)}
    out = {}
    for doc_id, (_, f) in own.items():
        weight = sum(gain[b] for b in f) // max(1, len(f))
        u = (int(sha(f"2024:{doc_id}")[:8], 16) + 0.5) / 4294967296
        out[doc_id] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    enough = sorted((-out[i][2], i) for i, (n, _) in own.items() if n >= least_words)
    for rank, (_, i) in enumerate(enough[: percent * len(enough) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_plain_sums(spark, tiny, longest):
    docs, target = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("documents", "benchmark"))
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(10**9, None), (10**9 + 1, "the " * 70_000), (10**9 + 2, "")]
    want = plain_resample(rows, [r.text for r in target.collect()], longest, 30, 20)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance.resample(docs, target, percent=30, longest=longest).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == want


def test_resampling_of_odd_rows(odd_docs, no_docs):
    drawn = importance.resample(odd_docs, no_docs, percent=100, least_words=1).collect()
    assert len(drawn) == odd_docs.count()
    ranks = sorted(r["rank"] for r in drawn if r["rank"])
    assert ranks == list(range(1, 1 + sum(r.n_words > 0 for r in drawn)))
    assert importance.resample(no_docs, odd_docs).count() == 0


def test_ranks_of_equal_scores_follow_the_id(spark):
    rows = [(i, 20 + i % 2, i % 3) for i in range(300)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long")
    ranked = {r.doc_id: r["rank"] for r in importance.rank_highest(scored, 50, 21).collect()}
    order = sorted((i for i, n, _ in rows if n >= 21), key=lambda i: (-(i % 3), i))
    assert ranked == {i: None for i, _, _ in rows} | {i: rank for rank, i in enumerate(order[:75], 1)}
