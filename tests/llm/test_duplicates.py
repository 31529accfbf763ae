"""Near duplicates, embeddings and shared passages against brute force."""

import random

import numpy as np
import pytest

from vacancylens.llm import near_duplicates, neighbours, passages
from vacancylens.llm.components import connected_components


def lowest_reachable(ids: list[int], linked) -> dict[int, int]:
    """The lowest id of each one's component, by plain search."""
    found = {}
    for start in sorted(ids):
        if start not in found:
            stack = [start]
            while stack:
                a = stack.pop()
                if a not in found:
                    found[a] = start
                    stack += [b for b in ids if b not in found and linked(a, b)]
    return found


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (-5, 130), (130, 129)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    pairs = {*edges, *((b, a) for a, b in edges)}
    assert got == lowest_reachable(sorted({x for e in edges for x in e}), lambda a, b: (a, b) in pairs)


def test_every_pair_within_the_radius_shares_a_table():
    rng = random.Random(1)
    masks = near_duplicates.covering_masks(3)
    for _ in range(2000):
        changed = sum(1 << i for i in rng.sample(range(64), 3))
        assert any(changed & (mask % 2**64) == 0 for mask in masks)


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 8)  # several cells in a bucket
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 2**63, 20)]
    prints = {b ^ sum(1 << int(i) for i in rng.choice(64, rng.integers(0, 5), replace=False)) for b in base for _ in range(25)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    edges = near_duplicates.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3)
    got = {r.node: r.component for r in connected_components(edges).collect()}
    expected = lowest_reachable(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert {p: got.get(p, p) for p in signed} == expected


def test_one_of_each_group_stays(odd_docs, no_docs):
    groups = near_duplicates.near_duplicate_groups(odd_docs, 3, 3).collect()
    assert len(groups) == odd_docs.count()
    component = {r.doc_id: r.component_id for r in groups}
    assert component[2] == component[1] == 1 and component[5] == component[4] == component[3] == 3
    kept = near_duplicates.keep_one_of_each(odd_docs, 3, 3)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 7, 8]
    assert near_duplicates.keep_one_of_each(no_docs, 3, 3).count() == 0


def test_different_documents_that_share_an_id_stay(spark):
    rng = random.Random(3)
    first, second, third = (" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(3))
    rows = [(2, first), (2, second), (2, second), (3, first), (1, third), (None, third)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, row int")
    kept = near_duplicates.keep_one_of_each(docs, 3, 3)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, third), (2, first), (2, second), (None, third)], key=str)


def test_vectors_of_different_lengths_are_refused(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError, match="1 to 2 numbers"):
        neighbours.embedding_duplicates(rows)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 16))
    rows = []
    for i in range(700):
        near = i < 300  # one group larger than the neighbour lists, in one label
        v = centres[0 if near else i % 60] + rng.standard_normal(16) * (0.04 if near else rng.choice([0.05, 0.6]))
        rows.append((i, v.tolist(), 1 if near else int(i % 60 % 4)))
    rows += [(700, rows[5][1], 1), (701, None, 1), (702, [0.0] * 16, 1), (703, [float("nan")] * 16, 1), (704, rows[5][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in neighbours.embedding_duplicates(table).collect()}
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:701]}

    def linked(a: int, b: int) -> bool:
        return a != b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.98

    lowest = lowest_reachable(list(usable), linked)
    for i in usable:
        assert (got[i].n_links, got[i].component_id) == (sum(linked(i, j) for j in usable), lowest[i])
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (701, 702, 703, 704))
    assert neighbours.embedding_duplicates(table.limit(0)).count() == 0


def test_shared_passages_are_found_to_the_word_and_cut(spark, odd_docs, no_docs):
    rng = random.Random(3)
    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    shared, other = words(60), words(52)
    edited = [*shared[:30], "changed", *shared[31:]]
    texts = [words(100) + shared + words(80), words(33) + shared + words(80), words(7) + edited + words(200) + other, other, words(500)]
    texts.append(shared[:30] + words(400))  # too short a repeat
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.doc_id, r.start, r.words, r.source_id, r.source_start) for r in passages.shared_passages(docs).collect())
    assert found == [(1, 33, 60, 0, 100), (2, 7, 60, 0, 100), (3, 0, 52, 2, 267)]
    left = {r.doc_id: len(r.text.split()) for r in passages.remove_shared_passages(docs).collect()}
    assert left == {0: 240, 1: 113, 2: 259, 4: 500, 5: 430}
    same = passages.remove_shared_passages(odd_docs)
    assert same.columns == odd_docs.columns and same.count() == odd_docs.count()
    assert passages.remove_shared_passages(no_docs).count() == 0


def test_passages_whose_pieces_stand_in_earlier_documents(spark):
    rng = random.Random(8)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    shared, repeated = words(60), words(70)
    pieces = [words(20) + shared[i : i + 12] + words(20) for i in range(0, 56, 8)]
    texts = [*enumerate(pieces), (20, words(30) + shared + words(30)), (21, words(40) + shared + words(9))]
    # An id that repeats is no source, and hides no passage of the others.
    texts += [(10, repeated), (10, repeated), (22, words(5) + repeated), (23, words(8) + repeated)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    found = sorted((r.doc_id, r.start, r.words, r.source_id, r.source_start) for r in passages.shared_passages(docs).collect())
    assert found == [(21, 40, 60, 20, 30), (23, 8, 70, 22, 5)]


def test_edited_passages_whose_pieces_stand_in_earlier_documents(spark):
    rng = random.Random(11)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    early, late = [], []
    for pair in range(40):
        shared = words(60)
        edited = list(shared)
        for _ in range(pair % 2 + 1):
            edited[rng.randrange(5, 55)] = "changed"
        early += [words(20) + shared[i : i + 12] + words(20) for i in range(0, 56, 8)]
        late += [words(30) + shared + words(30), words(40) + edited + words(9)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(early + late)], "doc_id long, text string")
    found = {(r.doc_id, r.source_id) for r in passages.shared_passages(docs).collect()}
    first = len(early)
    pairs = {(i + 1, i) for i in range(first, first + len(late), 2)}
    assert found <= pairs and len(found) >= 0.9 * len(pairs), len(found)


def test_edited_passages_whose_pieces_stand_in_many_earlier_documents(spark):
    rng = random.Random(12)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    early, late = [], []
    for _ in range(20):
        shared = words(60)
        edited = [*shared[:30], "changed", *shared[31:]]
        early += [words(20) + shared[i : i + 12] + words(20) for _ in range(12) for i in range(0, 56, 8)]
        late += [words(30) + shared + words(30), words(40) + edited + words(9)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(early + late)], "doc_id long, text string")
    found = {(r.doc_id, r.source_id) for r in passages.shared_passages(docs).collect()}
    assert found == {(i + 1, i) for i in range(len(early), len(early) + len(late), 2)}


def test_edited_passages_from_where_two_copies_meet(spark):
    rng = random.Random(14)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    texts, expected = [], set()
    for _ in range(10):
        first, second = words(60), words(60)
        edited = first[30:] + second[:30]
        edited[12] = edited[46] = "changed"
        at = len(texts)
        texts += [words(20) + first + words(20), words(20) + second + words(20), first + second, words(30) + edited + words(30)]
        expected |= {(at + 2, at), (at + 2, at + 1), (at + 3, at + 2)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.source_id) for r in passages.shared_passages(docs).collect()} == expected


def test_a_word_that_repeats_gives_no_passage_for_every_shift(spark):
    texts = ["start " + "again " * 3000, "other " + "again " * 2500 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.shared_passages(docs).collect()
    covered = set().union(*(range(r.start, r.start + r.words) for r in found))
    assert len(covered) >= 2450 and len(found) < 200


def test_passages_go_on_behind_edits_near_their_ends(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(20):
        shared, *around = ([f"w{rng.randrange(5000)}" for _ in range(60)] for _ in range(5))
        edited = [*shared[:6], "changed", *shared[7:53], "changed", *shared[54:]]
        texts += [around[0] + shared + around[1], around[2] + edited + around[3]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.doc_id, r.start, r.words, r.source_id) for r in passages.shared_passages(docs).collect())
    assert found == [(i, 60, 60, i - 1) for i in range(1, 40, 2)]


def test_a_passage_runs_on_while_the_words_around_its_matches_are_equal():
    rng = random.Random(7)
    own = rng.randbytes(200)
    other = own[:190] + bytes(b ^ 1 for b in own[190:])
    assert [p[:4] for p in passages.align(own, other, [80, 96, 110], [80, 96, 110], 50, 0.8)] == [(0, 190, 0, 190)]


def test_a_passage_is_kept_where_scattered_pieces_follow(spark):
    rng = random.Random(6)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    shared, pieces = words(60), [words(10) for _ in range(12)]
    texts = [shared + [w for p in pieces for w in words(14) + p] for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    (found,) = passages.shared_passages(docs).collect()
    assert (found.start, found.source_start) == (0, 0) and found.words >= 60 and found.equal >= 0.8


def test_families_of_near_copies_are_joined_by_their_links(spark):
    rng = np.random.default_rng(2)
    apart = np.zeros((2, 16))
    apart[:, 0], apart[1, 1] = 1, 0.12
    rows = [(i, (apart[i % 2] + rng.standard_normal(16) * 0.002).tolist(), 1) for i in range(60)]
    found = neighbours.embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(59, 0)}


def test_an_audit_that_finds_no_known_link_is_not_passed(spark):
    rows = [(i, "x", np.array([1.0, i * 1e-3]).tobytes(), i) for i in range(4)]
    vectors = spark.createDataFrame(rows, "node long, label string, packed binary, family long")
    graph = spark.createDataFrame([], "a long, b long, cosine double")
    assert neighbours.audit(graph, vectors, 4, 0.98) == 0.0
    assert neighbours.audit(graph, vectors.limit(1), 1, 0.98) == 1.0
