"""Replace personal data by surrogates of the same kind and format.

A surrogate is a keyed permutation of the original within its format: digits become digits, letters
become letters of the same script, case and sound (vowels stay vowels), known first names become
first names of the same gender.  So two different originals never share a surrogate, and the same
original gets the same one in every document, without a table of what was seen.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that may stand for each other; others stand for letters of their own script.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "0123456789")
# First names by script and gender.
FIRST_NAMES = (
    ("anna", "clara", "elena", "emma", "julia", "laura", "maria", "nina", "paula", "sarah", "sofia", "vera"),
    ("adam", "carlos", "david", "felix", "jean", "john", "lucas", "martin", "paul", "peter", "thomas", "victor"),
    ("анна", "вера", "елена", "ирина", "мария", "наталья", "ольга", "татьяна"),
    ("алексей", "андрей", "дмитрий", "иван", "михаил", "николай", "павел", "сергей"),
)
TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа"
# Accents and vowel signs that are characters of their own; they stay where they are.
MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c).startswith("M"))
MARK_SET = frozenset(MARKS)
LETTER = rf"[^\W\d_][{MARKS}]*"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = "|".join(
    (
        r"\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3}[ -]?\d{2}[ -]?\d{2}(?!\d)",
        # Without a country code: an area code in brackets or after a zero, or three groups with dashes.
        r"(?<![\d(])\(\d{2,5}\) ?\d{3,4}[ -]?\d{2,4}(?:[ -]?\d{2})?(?!\d)",
        r"(?<![\d.,-])0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}(?![\d.,-]*\d)",
        r"(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])",
    )
)
IP = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
CARD = r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)"
# What comes first tells most places apart: a run of address characters, a digit or bracket, a capital.
ENTITY = re.compile(
    rf"(?<![\w.+-])(?P<email>[\w.+-]{{1,64}}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    rf"|(?=[\d+(])(?:(?P<social>{SOCIAL})|(?P<phone>{PHONE})|(?P<ip>{IP})|(?P<card>{CARD}))"
    rf"|\b(?=[{''.join(sorted({title[0] for title in TITLES.split('|')}))}])(?P<name>(?:{TITLES})\.? (?:(?:{LETTER})+ )?(?:{LETTER})+)"
    rf"|\b(?=[A-Z]{{2}}\d)(?P<iban>{IBAN})"
)
CLASS_OF = {c: group for group in LETTERS for c in group}


@cache
def other_letters() -> dict[str, str]:
    """The letters outside ``LETTERS``, each with those of its script, kind and block."""
    groups = defaultdict(list)
    for c in map(chr, range(0x80, 0x32400)):
        kind = unicodedata.category(c)
        if kind.startswith("L") and c.lower() == c and c not in CLASS_OF:
            upper = c.upper()
            # Blocks keep rare forms apart from the usual letters; only those of Chinese and Korean are large.
            block = ord(c) // (0x4E00 if 0x3400 <= ord(c) < 0xF900 else 0x100)
            groups[unicodedata.name(c, "?").split()[0], kind, block, upper != c and len(upper) == 1 and upper.lower() == c].append(c)
    return {c: letters for letters in map("".join, groups.values()) for c in letters}


def class_of(letter: str) -> str | None:
    """The letters that may stand for a small letter or digit; None if it stays."""
    return CLASS_OF.get(letter) or (None if letter.isascii() else other_letters().get(letter))


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()
        self.first_names = {name: new for group in FIRST_NAMES for name, new in self._shuffle(group, "first").items()}
        self.single: dict[tuple[str, int], dict[int, int]] = {}

    def _draw(self, label: str, step: int, value: int, below: int) -> int:
        digest = blake2b(f"{label}/{step}/{value}".encode(), key=self.key, digest_size=32)
        return int.from_bytes(digest.digest(), "big") % below

    def _shuffle(self, items, label: str) -> dict:
        """Each item with the next one in a keyed order, so that none keeps its place."""
        order = sorted(items, key=lambda item: blake2b(f"{label}/{item}".encode(), key=self.key).digest())
        return dict(zip(order, order[1:] + order[:1], strict=True))

    def permute(self, digits: list[int], bases: list[int], label: str) -> list[int]:
        """A keyed one-to-one mapping of mixed-base numbers that leaves none in place.

        Each half is shifted by a hash of the other; the next number is then taken, and the shifts taken back.
        """
        if len(bases) == 1:
            if (label, bases[0]) not in self.single:
                self.single[label, bases[0]] = self._shuffle(range(bases[0]), f"{label}/{bases[0]}")
            return [self.single[label, bases[0]][digits[0]]]
        cut = (len(bases) + 1) // 2
        sizes = prod(bases[:cut]), prod(bases[cut:])
        halves = [0, 0]
        for i, (digit, base) in enumerate(zip(digits, bases, strict=True)):
            halves[i >= cut] = halves[i >= cut] * base + digit
        for step in range(8):
            side = step % 2
            halves[side] = (halves[side] + self._draw(label, step, halves[1 - side], sizes[side])) % sizes[side]
        halves[1] = (halves[1] + 1) % sizes[1]
        if not halves[1]:
            halves[0] = (halves[0] + 1) % sizes[0]
        for step in reversed(range(8)):
            side = step % 2
            halves[side] = (halves[side] - self._draw(label, step, halves[1 - side], sizes[side])) % sizes[side]
        out = []
        for i in reversed(range(len(bases))):
            halves[i >= cut], digit = divmod(halves[i >= cut], bases[i])
            out.append(digit)
        return out[::-1]

    def same_format(self, text: str, label: str) -> str:
        """Letters and digits permuted; case and all other characters stay."""
        lowered = [c.lower() for c in text]
        classes = [class_of(c) for c in lowered]
        places = [i for i, group in enumerate(classes) if group]
        groups = [classes[i] for i in places]
        moved = self.permute([g.index(lowered[i]) for g, i in zip(groups, places, strict=True)], [len(g) for g in groups], label)
        out = list(text)
        for i, group, digit in zip(places, groups, moved, strict=True):
            out[i] = group[digit].upper() if text[i].isupper() else group[digit]
        return "".join(out)

    def email(self, text: str) -> str:
        front, _, top = text.rpartition(".")
        return f"{self.same_format(front, 'email')}.{top}"

    def phone(self, text: str) -> str:
        country = re.match(r"\+\d+?(?=[ (-]|\d{10}$)|\+\d|\(?0?", text)[0]
        return country + self.same_format(text[len(country) :], "phone")

    def ip(self, text: str) -> str:
        return ".".join(map(str, self.permute([int(x) for x in text.split(".")], [256] * 4, "ip")))

    def social(self, text: str) -> str:
        return self.same_format(text, "social")

    def iban(self, text: str) -> str:
        """The country stays; the account is permuted, and right check digits stay right."""
        account = self.same_format(text[4:], "iban")
        if _iban_rest(text) != 1:
            return text[:2] + self.same_format(text[2:], "iban")
        return f"{text[:2]}{98 - _iban_rest(f'{text[:2]}00{account}'):02d}{account}"

    def card(self, text: str) -> str:
        """Numbers with a right check digit get such numbers, others get others."""
        valid, moved = _check_sum(text) == 0, self.same_format(text, "card")
        if valid:
            front = self.same_format(text[:-1], "card")
            return front + str(-_check_sum(front + "0") % 10)
        while _check_sum(moved) == 0:
            moved = self.same_format(moved, "card")
        return moved

    def name(self, text: str) -> str:
        title, *names = text.split(" ")
        return " ".join([title, *(self._name(n) for n in names)])

    def _name(self, name: str) -> str:
        new = self.first_names.get(name.lower())
        if new is None:
            moved = self.same_format(name, "name")
            while moved.lower() in self.first_names:
                moved = self.same_format(moved, "name")
            return moved
        return new.upper() if name.isupper() and len(name) > 1 else new.capitalize() if name[0].isupper() else new

    def entities(self, text: str) -> list[tuple[int, int, str]]:
        """``(start, end, kind)`` of all personal data in order, with every further mention of a detected name."""
        found = [(m.start(), m.end(), m.lastgroup) for m in ENTITY.finditer(text) if m.lastgroup != "iban" or _iban_rest(m[0]) == 1]
        parts = {part for a, b, kind in found if kind == "name" for part in text[a:b].split(" ")[1:] if len(part) > 1}
        if parts:
            written = sorted(parts | {part.upper() for part in parts}, key=lambda part: (-len(part), part))
            ends = [-1, *(b for _, b, _ in found)]
            starts = [*(a for a, _, _ in found), len(text)]
            known = len(found)
            for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, written))})(?!\w)", text):
                at = bisect_right(starts, m.start(), hi=known)
                if m.start() >= ends[at] and m.end() <= starts[at] and text[m.end() : m.end() + 1] not in MARK_SET:
                    found.append((m.start(), m.end(), "mention"))
        return sorted(found)

    def mention(self, text: str) -> str:
        return self._name(text)

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """The text with surrogates, and the kind and place (code points, in the new text) of each."""
        out, found, end, length = [], [], 0, 0
        for a, b, kind in self.entities(text):
            new = getattr(self, kind)(text[a:b])
            out += [text[end:a], new]
            length += a - end
            found.append({"kind": "name" if kind == "mention" else kind, "start": length, "length": len(new), "surrogate": new})
            length += len(new)
            end = b
        return "".join(out) + text[end:], found


def _iban_rest(text: str) -> int:
    """The account number modulo 97, which is 1 if its check digits are right."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def _check_sum(digits: str) -> int:
    """The Luhn sum modulo 10."""
    numbers = [int(c) for c in reversed(digits) if c.isdigit()]
    return sum(numbers[::2] + [sum(divmod(2 * n, 10)) for n in numbers[1::2]]) % 10


def pseudonymize(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, n_entities, entities)`` per row, personal data replaced.

    Finds e-mail addresses, phone, card, account and social security numbers, IPv4 addresses, names that
    follow a title, and every further mention of a part of such a name, as written or in capitals.
    ``entities`` lists kind, start, length and surrogate of each; originals are not returned.  A null
    text stays null with no entities; repeated rows and null ids are kept; other columns are not read.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    entity = "array<struct<kind:string,start:int,length:int,surrogate:string>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("surrogate", pa.string())])
        )
        for batch in batches:
            texts = batch.column(1).to_pylist()
            new = [(None, []) if t is None else surrogates.replace(t) for t in texts]
            columns = [
                batch.column(0),
                pa.array([t for t, _ in new], pa.string()),
                pa.array([len(found) for _, found in new], pa.int32()),
                pa.array([found for _, found in new], kind),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_entities", "entities"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"doc_id long, text string, n_entities int, entities {entity}")


def shared_surrogates(originals: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original: an audit that must come back empty.

    ``originals`` has the columns ``kind``, ``original`` and ``surrogate``.
    """
    return originals.groupBy("kind", "surrogate").agg(F.countDistinct("original").alias("originals")).where("originals > 1")
