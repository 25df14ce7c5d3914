"""Small invented corpora for the corpus operators; every text and identity in them is made up for the tests."""

from __future__ import annotations

import random

LONG_WORDS = 30_000


def prose(seed: int, n: int) -> str:
    """``n`` made-up words, from a few hundred different ones."""
    rng = random.Random(seed)
    return " ".join(rng.choice("kalo meri tavu sonte pilu").replace("\n", "") + rng.choice(["", "ra", "ni", "sto", "bel"]) * rng.randint(0, 3) for _ in range(n))


def edited(text: str, seed: int, every: int) -> str:
    """``text`` with one word in ``every`` replaced."""
    rng = random.Random(seed)
    return " ".join(f"edit{rng.randint(0, 999)}" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def odd_rows() -> list[tuple]:
    """(doc_id, text, source) with nulls, empty and very long texts, repeated rows and texts outside ASCII."""
    base = prose(1, 200)
    return [
        (1, base, "b"), (2, base, "a"), (3, edited(base, 1, 60), None), (4, None, "a"), (5, "", "a"), (6, " \n\t ", None),
        (7, "solo", "c"), (8, "two words", "c"), (9, prose(2, LONG_WORDS), "b"), (None, "kein Name für diesen Text, ça va", "b"),
        (10, "same row twice", "c"), (10, "same row twice", "c"), (11, "naïve 東京 Ünïcode\u00a0text |<&>| ", "a"), (12, "x" * 5000, "b"),
    ]


DOCS = "doc_id bigint, text string, source string"
