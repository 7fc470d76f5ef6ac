"""Synthetic test texts and pure-Python reference implementations of the text operators."""

from __future__ import annotations

import re
from fractions import Fraction
from random import Random

DOC_SCHEMA = "doc_id long, text string"

# Syllables used to build the words of each synthetic language. Danish and Norwegian largely overlap.
SYLLABLES = {
    "da": "af er hed ig kø lig ske tte ud vej ød".split(),
    "nb": "av er het ig kjø lig ske tte ut vei øt".split(),
    "it": "che chi gli ino mente ono tto zio zza".split(),
    "el": "αι δη κα λο μα νο πο σι τη".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE  Two\tthree",
    "Ärger ÄRGER ärger     \u0085 x y",
    "日本語のテキスト 𝕎𝕎 😀😀 \x00 \x1c ﻿",
    "1234 5678 ?! ...",
    "it's they'RE 'll ''s <|endoftext|>   spaces   \n\n\n end ",
]


def generate_text(rng: Random, n_words: int, language: str = "it") -> str:
    """Generate a text of random words with one to three syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def tokenize_words(text: str | None) -> list[bytes]:
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def build_shingles(words: list, width: int) -> frozenset:
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def jaccard(left: frozenset, right: frozenset) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)
