"""Invented texts for the corpus tests."""

from __future__ import annotations

import random

WORDS = ("the of and to in that is was for as with be on by at from or an are this "
         "river stone market window garden letter winter engine summer bridge harbour").split()
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int) -> str:
    """Plain invented text."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) * (draw.random() < 0.3)
                    for _ in range(words))


# Null, blank, non-Latin, very long and repeated texts.
ODD_TEXTS = [None, "", " ", "\n\n", "word", "été 漢字 \U0001f600 word", "a" * 5000,
             prose(1, 20_000), prose(2, 60), prose(2, 60)]
