"""Removes word passages that stand in earlier documents, by suffix automata.

Reference passages form a suffix automaton; a document streams through it, which tells for
every word how long a passage ending there the references hold (the matching statistics).
Passages of at least the least length are removed. The references are the whole corpus, so
the automata are not broadcast: passages are dealt out by content, and each task builds the
automaton of its own share, adding each document after it has been matched.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.passages import Kind, covered, opened, with_repeats
from tillroll.llm.texts import documents

WINDOW = 13


class SuffixAutomaton:
    """Holds every run of symbols of the sequences added to it."""

    def __init__(self) -> None:
        self.onward: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _extend(self, last: int, symbol: int) -> int:
        onward, length, link = self.onward, self.length, self.link
        if (known := onward[last].get(symbol)) is not None:
            return known if length[known] == length[last] + 1 else self._split(last, symbol, known)
        new = len(onward)
        onward.append({})
        length.append(length[last] + 1)
        link.append(0)
        while last >= 0 and symbol not in onward[last]:
            onward[last][symbol] = new
            last = link[last]
        if last >= 0:
            known = onward[last][symbol]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, symbol, known)
        return new

    def _split(self, last: int, symbol: int, known: int) -> int:
        """Gives the shorter runs of a state one of their own."""
        new = len(self.onward)
        self.onward.append(self.onward[known].copy())
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[known])
        self.link[known] = new
        while last >= 0 and self.onward[last].get(symbol) == known:
            self.onward[last][symbol] = new
            last = self.link[last]
        return new

    def statistics(self, sequence: list[int]) -> Iterator[int]:
        """For each symbol, the length of the longest known run that ends there."""
        onward, length, link = self.onward, self.length, self.link
        state = matched = 0
        for symbol in sequence:
            while state and symbol not in onward[state]:
                state = link[state]
                matched = length[state]
            if symbol in onward[state]:
                state = onward[state][symbol]
                matched += 1
            yield matched


def matched_passages(codes: np.ndarray, offsets: np.ndarray, docs: np.ndarray, least: int = WINDOW):
    """Segment numbers, starts and ends of the passages that segments of earlier documents hold."""
    automaton, symbols = SuffixAutomaton(), codes.tolist()
    found, waiting = [], []
    for i, doc in enumerate(docs):
        if i and doc != docs[i - 1]:
            for sequence in waiting:
                automaton.add(sequence)
            waiting = []
        sequence = symbols[offsets[i] : offsets[i + 1]]
        for end, matched in enumerate(automaton.statistics(sequence), 1):
            if matched >= least:
                found.append((i, end - matched, end))
        waiting.append(sequence)
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def word_codes(text: bytes) -> np.ndarray:
    split = text.split()
    return np.fromiter(map(crc32, split), np.uint32, len(split))


WORDS = Kind(word_codes, np.uint32, WINDOW, 5)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `kept`, the words left joined by spaces, as UTF-8 bytes.

    A word goes if it lies in 13 successive words that also start in a document with a smaller
    id. One row comes out for each input row. Null texts count as empty; documents with a null
    id stay whole and are no reference; rows that repeat an id are no reference for each other.
    Words are told apart by 32-bit checksums, of which thirteen in a row must agree.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for doc_id, text, cuts in opened(pdf):
                split = text.split()
                gone = covered(len(split), cuts)
                kept = [w for w, x in zip(split, gone.tolist()) if not x] if cuts is not None else split
                out.append((doc_id, len(split), int(gone.sum()), b" ".join(kept)))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})

    return with_repeats(docs, WORDS, matched_passages).mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept binary")


def digest_documents(spark: SparkSession, folder: str) -> DataFrame:
    kept = without_repeated_passages(documents(spark, folder))
    return kept.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
