"""Made-up texts with the odd rows that real corpora hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.4)) % words}" for _ in range(n))


def odd_rows(seed: int = 1) -> list[tuple]:
    """Nulls in every column but the id, empty and long texts, copies, runs, near copies and a shared passage."""
    rng = random.Random(seed)
    passage = prose(rng, 60)
    base = prose(rng, 200).split()
    texts = [None, "", " \t\n", "one", "a b c", passage, passage, "x " * 70, "x " * 45 + "y", "p q " * 30, "z p q " + "p q " * 20]
    texts += [prose(rng, rng.randrange(5, 120)) for _ in range(12)]
    texts += [f"{prose(rng, 15)}\n{passage}  {prose(rng, 9)}" for _ in range(6)]
    for _ in range(8):
        copy = list(base)
        copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    texts += ["dot\u0085less space\u001fsame ıI ß 漢字 \U0001f600 é", prose(rng, 5000)]
    return [(i * 3 + 1, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
