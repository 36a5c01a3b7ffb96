"""Document fingerprints that follow edit distance: order MinHash.

Plain MinHash sees a text as a set and misses moved passages. Here every k-mer carries its
occurrence number, each hash function selects the few smallest, and their tuple is hashed in
text order: two texts agree in an entry only if they share these k-mers in the same order.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Characters in a k-mer, k-mers in a tuple, and entries in a fingerprint.
KMER, TUPLE, ENTRIES = 8, 2, 64
#: Hexadecimal digits of one entry.
DIGITS = 4
#: Hashes computed at once, which bounds the memory for long texts.
BLOCK = 1 << 20
FACTORS = np.random.default_rng(1).integers(1, 1 << 31, ENTRIES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered_kmers(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, occurrence number and place of each k-mer, equal ones side by side.

    A k-mer starts at every character; the last ones are filled up behind the text's end.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    hashes, step = np.concatenate([chars + np.uint64(1), np.zeros(KMER - 1, np.uint64)]), 1
    while step < KMER:
        hashes = mix(hashes[:-step] * np.uint64(3) + np.uint64(step)) + hashes[step:]
        step *= 2
    low = np.uint64(0xFFFFFFFF)
    together = np.sort((mix(hashes) & ~low) | np.arange(len(chars), dtype=np.uint64))
    codes, places = together >> np.uint64(32), together & low
    at = np.arange(len(codes))
    first = np.ones(len(codes), bool)
    first[1:] = codes[1:] != codes[:-1]
    return codes, (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64), places


def entries(text: str) -> np.ndarray:
    """The fingerprint's entries as 16-bit numbers; all zero for the empty text."""
    if not text:
        return np.zeros(ENTRIES, np.uint16)
    codes, numbers, places = numbered_kmers(text)
    hashes = (mix((codes << np.uint64(32)) | numbers) >> np.uint64(32)).astype(np.uint32)
    found = np.empty(ENTRIES, np.uint64)
    size = max(1, BLOCK // len(hashes))
    for start in range(0, ENTRIES, size):
        drawn = FACTORS[start : start + size, None] * hashes
        selected = np.empty((min(TUPLE, len(hashes)), len(drawn)), np.int64)
        for row in selected:
            row[:] = drawn.argmin(axis=1)
            drawn[np.arange(len(drawn)), row] = 0xFFFFFFFF
        in_order = np.take_along_axis(selected, places[selected].argsort(axis=0), axis=0)
        signed = np.zeros(len(drawn), np.uint64)
        for row in in_order:
            signed = mix(signed * np.uint64(3) + codes[row] + np.uint64(1))
        found[start : start + size] = signed
    return (found >> np.uint64(48)).astype(np.uint16)


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """A text's fingerprint in hexadecimal digits; null counts as the empty text.

    Equal texts have equal fingerprints, whatever else is in the table.
    """
    return pd.Series([entries(text or "").astype(">u2").tobytes().hex() for text in texts], dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """The share of entries in which two fingerprints agree, from 0 to 1; null if one is null."""
    places = F.sequence(F.lit(1), F.lit(ENTRIES * DIGITS), F.lit(DIGITS))
    same = F.filter(places, lambda i: a.substr(i, F.lit(DIGITS)) == b.substr(i, F.lit(DIGITS)))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / ENTRIES)
