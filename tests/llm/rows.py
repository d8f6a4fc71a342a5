"""Texts made up for these tests, with the odd ones that landed tables may hold."""

import random

ODD_TEXTS = [None, "", " \n\t ", "a", "Äß\x0bç ñ x y", "a\x00b\x1cc", "word " * 3000, "x" * 50_000, "\n\n|", "日本語 🙂 тест"]


def sentence(rng: random.Random, words: int, syllables: str = "an er in on re st th nd ou ea ti es or ha") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(seed: int = 1, n: int = 40) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    texts = ["\n".join(sentence(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 6))) for _ in range(n)]
    return list(enumerate(texts + ODD_TEXTS + texts[:3]))
