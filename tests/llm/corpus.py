"""Small made-up documents for the text operators' tests."""

import random

SCHEMA = "doc_id long, text string, seeds string, id string"


def prose(rng: random.Random, n: int) -> str:
    syllables = ["an", "the", "re", "ou", "ti", "on", "és", "ing", "of", "ble"]
    found = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + ("\n" if rng.random() < 0.08 else " ") for w in found)


def documents(seed: int = 5) -> list[tuple]:
    """Prose with copies, near copies and shared passages, and odd rows: nulls, white space, repeats."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([3, 40, 120, 300])) for _ in range(40)]
    texts += [texts[3], texts[3], texts[7] + " more words", "x " * 900, "x " * 950]
    shared = prose(rng, 30)
    texts += [prose(rng, 20) + shared + prose(rng, 20) for _ in range(6)]
    near = prose(rng, 200).split(" ")
    for i in range(8):
        changed = near.copy()
        changed[20 * i + 5] = f"changed{i}"
        texts.append(" ".join(changed))
    texts += [None, "", " \n\t ", "\x1c\x85 word joined", "one", "one"]
    rng.shuffle(texts)
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, "text of a row without an id", "clash", None), (None, None, None, None)]
