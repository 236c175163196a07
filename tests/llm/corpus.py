"""A small corpus built for the tests, with plain word-by-word answers to compare with."""

from __future__ import annotations

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, n_words string, row string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgñé") for _ in range(rng.randint(2, 7))) for _ in range(n))


def corpus(seed: int = 5) -> list[tuple]:
    """Copies, near copies, a shared passage, looping text, odd white space, null and empty texts.
    The last two columns clash with names that the jobs use."""
    rng = random.Random(seed)
    base, shared = sentence(rng, 120), sentence(rng, 45)
    texts = [base, base, None, "", " \n\t ", "one", "ONE", "a b c", base.upper(), "la " * 90, "x" * 700, "é" * 301]
    for _ in range(12):
        words = base.split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = "edit"
        texts.append("  ".join(words))
    for _ in range(6):
        texts.append(f"{sentence(rng, 30)}\n{shared}\t{sentence(rng, 25)}")
    texts += [sentence(rng, 3000), "La\nla la, 😀 ok\n" + sentence(rng, 40)]
    rng.shuffle(texts)
    return [(i * 3, t, None if i % 7 == 0 else f"s{i % 3}", "5", "r") for i, t in enumerate(texts)]


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)
