"""Encode texts word by word, remembering the words already encoded.

Byte-level BPE never merges across the start of a white-space run, so a text may be cut before each
single space and the parts encoded apart.  Texts repeat their words, so most parts are known.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator

# How the byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it, which is what the tokenizers' split patterns use.
SPACES = r" \t\n\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A space with white space on both sides: cutting there would split a run.
INSIDE_RUN = re.compile(f"[{SPACES}] [{SPACES}]")
# Words that one worker process remembers, the longest of them, and characters split at a time.
REMEMBERED = 300_000
LONGEST = 128
CHARACTERS = 2_000_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens of a rank file: per line the token's bytes in base64 and its rank, which is also its id."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``CHARACTERS`` together."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


class WordCache:
    """Packed ids of texts, from a function that gives the packed ids of any list of strings."""

    def __init__(self, encode_parts: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self.encode_parts, self.remembered = encode_parts, remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for block in blocks(texts):
            # A text with long white-space runs is one part; otherwise a part is a first word or " word".
            split = [[t] if INSIDE_RUN.search(t) else t.split(" ") for t in block]
            firsts = self.encode_parts([parts[0] for parts in split])
            words = set().union(*(parts[1:] for parts in split))
            if len(self.known) > self.remembered:
                self.known = {}
            new = list(words - self.known.keys())
            self.known.update(zip(new, self.encode_parts([" " + w for w in new]), strict=True))
            for first, parts in zip(firsts, split, strict=True):
                yield first + b"".join(map(self.known.__getitem__, parts[1:]))
            for word in new:
                if len(word) > LONGEST:
                    del self.known[word]
