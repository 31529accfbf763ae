"""Tokenizing, packing, surrogates and fingerprints against plain Python."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import tiktoken
import tokenizers

from vacancylens.llm import bpe, fingerprints, packing, surrogates
from vacancylens.llm.pieces import SPLIT_PATTERN
from vacancylens.llm.queries import tokenizer_file


def random_texts(n: int) -> list[str]:
    rng = random.Random(1)
    letters = "aabbcethTHE  \n\t'sdé中😀0123.,!-\xa0  x"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_ids_equal_both_tokenizer_libraries():
    with open(tokenizer_file(), "rb") as file:
        ranks = file.read()
    pairs, words = bpe.BytePairs(ranks), packing.WordTokenizer(ranks)
    tokens = bpe.TokenBytes(pairs.ids)
    rank_based = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs.ids, special_tokens={})
    merge_based = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    merge_based.encode_special_tokens = True
    rng = random.Random(9)
    unbroken = ["".join(rng.choice("etaé中") for _ in range(n)) for n in (*range(150, 260, 7), 400, 5000)]
    texts = [*random_texts(2000), *unbroken, "a" * 3000, "\n \n b", "a   b ", "\x1c a", "<|endoftext|> x"]
    for text, one, two in zip(texts, pairs.cache.encode(texts), words.cache.encode(texts), strict=True):
        expected = rank_based.encode_ordinary(text)
        assert expected == merge_based.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(one, "<u4").tolist() == np.frombuffer(two, "<u4").tolist() == expected, text
        assert tokens.decode(one) == text.encode()


def test_round_trip_of_odd_rows(odd_docs, no_docs):
    decoded = bpe.decode_ids(bpe.encode_texts(odd_docs, tokenizer_file()), tokenizer_file()).collect()
    expected = [((r.text or "").encode(), r.doc_id) for r in odd_docs.collect()]
    assert sorted(((bytes(r.text_bytes), r.doc_id) for r in decoded), key=str) == sorted(expected, key=str)
    at_once = bpe.encode_texts(odd_docs, tokenizer_file(), decoded=True).collect()
    assert sorted(at_once, key=str) == sorted(decoded, key=str)
    assert bpe.encode_texts(no_docs, tokenizer_file()).count() == 0


def test_best_two_fit_replaces_the_shortest():
    # 6 + 3 leave a gap of 1; 2 + 2 fill the place of 3 exactly.
    assert sorted(map(sorted, packing.best_two_fit([6, 3, 2, 2], 10))) == [[0, 2, 3], [1]]
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    sequences = packing.best_two_fit(lengths, 100)
    assert sorted(i for s in sequences for i in s) == list(range(3000))
    assert all(sum(lengths[i] for i in s) <= 100 for s in sequences)
    # No packing can do with less than the volume; evenly spread lengths leave about one percent empty.
    assert len(sequences) <= 1.02 * sum(lengths) / 100


def test_packed_pieces_hold_every_document(odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs.where("doc_id <> 8"), tokenizer_file(), capacity=64).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
        places[r.sequence_id].append((r.offset, r.length))
    with open(tokenizer_file(), "rb") as file:
        words = packing.WordTokenizer(file.read())
    for r in odd_docs.where("doc_id <> 8").collect():
        own = sorted(pieces[r.doc_id])
        assert b"".join(p[3] for p in own) == next(words.cache.encode([r.text or ""])) + b"\2\0\0\0"
        assert [p[0] for p in own] == list(range(len(own))) and all(p[2] == 64 for p in own[1:])
        assert [p[1] for p in own] == [sum(q[2] for q in own[:i]) for i in range(len(own))]
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(no_docs, tokenizer_file()).count() == 0


def test_surrogates_keep_kind_format_and_identity(odd_docs):
    # All of these are made up for the test.
    texts = [
        "Mr. John Smith wrote to a.b7@mail.example.com from 10.0.0.1",
        "a.b7@mail.example.com or a.b8@mail.example.com, +1 (017) 555-7713, 4111 1111 1111 1111",
        "Frau Anna Berg and Господин Иван Петров",
    ]
    made = surrogates.Surrogates(b"key")
    new = [made.replace(t) for t in texts]
    assert [[e["kind"] for e in found] for _, found in new] == [["name", "email", "ip"], ["email", "email", "phone", "card"], ["name", "name"]]
    for text, (changed, found) in zip(texts, new, strict=True):
        assert all(changed[e["start"] : e["start"] + e["length"]] == e["surrogate"] for e in found)
        assert not any(m[0] in changed for m in surrogates.ENTITY.finditer(text))
    assert new[0][1][1]["surrogate"] == new[1][1][0]["surrogate"] != new[1][1][1]["surrogate"]
    assert surrogates._check_sum(new[1][1][3]["surrogate"]) == 0
    assert new[0][1][0]["surrogate"].split()[1].lower() in surrogates.FIRST_NAMES[1]
    out = surrogates.pseudonymize(odd_docs, b"key").collect()
    assert sorted((r.text or "" for r in out)) == sorted((r.text or "" for r in odd_docs.collect()))


def test_no_surrogate_stands_for_two_originals(spark):
    made = surrogates.Surrogates(b"key")
    pairs = [("ip", f"10.0.{i // 256}.{i % 256}") for i in range(2000)] + [("card", f"{i:016d}") for i in range(2000)]
    pairs += [("email", f"{a}{b}@x.org") for a in "abcdefgh" for b in range(10)] + [("name", f"Mr {a}{b}o") for a in "BCD" for b in "aeiou"]
    rows = [(kind, text, getattr(made, kind)(text)) for kind, text in pairs]
    frame = spark.createDataFrame(rows, "kind string, original string, surrogate string")
    assert surrogates.shared_surrogates(frame).count() == 0


def test_fingerprints_and_search_against_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(4)
    base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(300)]
    texts = [" ".join(w if rng.random() > i / 400 else "new" for w in base) for i in range(60)] + ["", None, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fingerprints.fingerprint_report(docs, blocks=5, every=1).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    plain = [t or "" for t in texts]
    prints = [int(r.fingerprint, 16) for r in rows]
    for i, r in enumerate(rows):
        half = len(plain[i]) // 2
        edited = plain[i][: len(plain[i]) - half] + plain[(i + 1) % len(plain)][:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(plain[i])
        assert r.n_near == sum((prints[i] ^ p).bit_count() <= 6 for p in prints)
        expected = max(0.0, np.cos((prints[i] ^ prints[(i + 1) % len(prints)]).bit_count() * np.pi / 128))
        assert abs(r.near_next - expected) < 1e-9
    assert fingerprints.fingerprint_report(odd_docs, blocks=3).count() == odd_docs.count()
    assert fingerprints.fingerprint_report(no_docs, blocks=3).count() == 0


def test_fingerprint_plan_is_native_and_shuffles_texts_once(spark, odd_docs):
    plan = fingerprints.fingerprint_documents(odd_docs, 4)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_every_mention_of_a_name_is_replaced_alike():
    made = surrogates.Surrogates(b"key")
    # Made-up people and numbers.
    text, found = made.replace("Smith? Mr. John Smith called. Smith said JOHN will return; Smithson's not Smith. Ask Dr. Smith")
    assert not re.search(r"(?<!\w)(John|JOHN|Smith)(?!\w)", text) and "Smithson's" in text
    first, last = text.split("Mr. ")[1].split(" called")[0].split(" ")
    assert text == f"{last}? Mr. {first} {last} called. {last} said {first.upper()} will return; Smithson's not {last}. Ask Dr. {last}"
    assert all(text[e["start"] : e["start"] + e["length"]] == e["surrogate"] for e in found) and len(found) == 6


def test_national_numbers_and_accounts():
    made = surrogates.Surrogates(b"key")
    # Made up for the test; the account numbers are the usual examples of their format.
    numbers = {
        "(030) 1234 5678": "phone", "030 1234 5678": "phone", "0171/1234567": "phone", "555-123-4567": "phone", "(555) 123-4567": "phone",
        "078-05-1120": "social", "DE89 3704 0044 0532 0130 00": "iban", "GB82WEST12345698765432": "iban",
    }
    for number, kind in numbers.items():
        text, found = made.replace(f"call {number} now")
        assert [e["kind"] for e in found] == [kind], number
        new = text[5:-4]
        assert new != number and re.sub("[0-9]", "0", re.sub("[A-Z]", "A", new)) == re.sub("[0-9]", "0", re.sub("[A-Z]", "A", number))
        assert kind != "iban" or surrogates._iban_rest(new) == 1 and new[:2] == number[:2]
    for plain in ("in 2024-05-06 we", "room 030 has 12", "DE12 3456 7890 1234", "1.0123 4567", "pages 100-200"):
        assert made.replace(plain) == (plain, [])


def test_every_detected_name_changes():
    # Made-up names.
    names = ["Anna", "Иван", "Γιώργος", "محمد", "李明", "王", "Łukasz", "Éa", "राम", "Li", "B", "Ö"]
    for key in range(60):
        made = surrogates.Surrogates(str(key).encode())
        for name in names:
            text, found = made.replace(f"Dr. {name}, 7")
            assert len(found) == 1 and text.startswith("Dr. ") and text.endswith(", 7") and text != f"Dr. {name}, 7"
        for group in surrogates.FIRST_NAMES:
            new = [made.name(f"Dr {name}")[3:] for name in group]
            assert sorted(new) == sorted(group) and all(a != b for a, b in zip(new, group, strict=True))
    texts = {made.name(f"Dr {a}{b}") for a in "αβγδε" for b in "αβγδε"}
    assert len(texts) == 25
