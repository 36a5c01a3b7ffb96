"""Fill-in-the-middle training texts.

A text is cut into prefix, middle and suffix, which are put in an order that lets a model
learn to fill the gap. Cuts count code points, so they have to be found in the UTF-8 bytes.
A rolling hash cuts the bytes into chunks wherever their content says so; passages that
documents share thus give equal chunks, and what is known about a chunk is remembered under
its bytes. Adding up the chunks' counts leads to the one chunk that holds a cut.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, map_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
EDGE = len(PREFIX) - 1
#: A chunk ends where the hash of the last 16 bytes is below 1 / 512 of its range.
WINDOW, MEAN_CHUNK = 16, 512
#: Each worker remembers this many chunks; those longer than 4 KB are measured each time.
REMEMBERED, LONGEST_REMEMBERED = 1 << 16, 4096


class Summary(NamedTuple):
    """What counts of a chunk when it is joined to others."""

    chars: int  # code points that start in it
    marked: bool
    head: bytes
    tail: bytes


def char_starts(data: bytes) -> np.ndarray:
    """Places of the bytes that start a code point."""
    return np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)


def measure(chunk: bytes) -> Summary:
    return Summary(len(char_starts(chunk)), any(m in chunk for m in MARKS), chunk[:EDGE], chunk[-EDGE:])


remembered = lru_cache(REMEMBERED)(measure)


def chunks(data: bytes) -> list[bytes]:
    """The bytes in chunks whose ends depend on nothing but the bytes just before them."""
    hashes, step = np.frombuffer(data, np.uint8).astype(np.uint32), 1
    while step < WINDOW and len(hashes) > step:
        hashes = hashes[:-step] * np.uint32(0x9E3779B1 + 2 * step) + hashes[step:]
        step *= 2
    if step < WINDOW:
        return [data]
    low = hashes * np.uint32(0x85EBCA6B) < (1 << 32) // MEAN_CHUNK
    low[1:] &= ~low[:-1]  # a run of one repeated byte ends a chunk once at most
    ends = (np.flatnonzero(low) + WINDOW).tolist()
    if not ends or ends[-1] < len(data):
        ends.append(len(data))
    return [data[a:b] for a, b in zip([0, *ends], ends)]


class Chunked:
    """A text as chunks with their summaries."""

    def __init__(self, data: bytes):
        self.data, self.parts = data, chunks(data)
        self.summaries = [remembered(p) if len(p) <= LONGEST_REMEMBERED else measure(p) for p in self.parts]
        self.before = [0, *accumulate(s.chars for s in self.summaries)]  # code points before each chunk
        self.chars = self.before[-1]

    def marked(self) -> bool:
        """Whether the text holds one of the marks, within a chunk or across a seam."""
        edge = b""
        for s in self.summaries:
            if s.marked or any(m in edge + s.head for m in MARKS):
                return True
            edge = (edge + s.tail)[-EDGE:]
        return False

    def place(self, char: int) -> int:
        """The byte at which a code point starts; the text's end if it has no more."""
        if char >= self.chars:
            return len(self.data)
        i = bisect_right(self.before, char) - 1
        return sum(map(len, self.parts[:i])) + int(char_starts(self.parts[i])[char - self.before[i]])


def rearrange(docs: DataFrame, seed: int = 1, rearranged_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: `doc_id`, `n`, `form`, `prefix_chars`, `middle_chars` and `output`.

    `n` and the other lengths count code points. The cuts and the form are drawn from a hash of
    the seed and the id, so a rerun, or a row that repeats an id, gets the same ones. `psm`
    texts go prefix, suffix, middle; `spm` texts suffix, prefix, middle, each part behind its
    mark. Texts stay `plain`, without lengths of parts, if they are null (which counts as
    empty), empty or hold a mark, if their id is null, or if the draw says so.
    """

    def rows(batch: Iterable) -> Iterable:
        for doc_id, data in batch:
            text = Chunked(data or b"")
            drawn = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
            h1, h2, h3, h4 = (int.from_bytes(drawn[i : i + 4], "big") for i in range(0, 16, 4))
            if not data or doc_id is None or h3 % 100 >= rearranged_percent or text.marked():
                yield doc_id, text.chars, "plain", None, None, data or b""
                continue
            start, end = sorted((h1 % (text.chars + 1), h2 % (text.chars + 1)))
            a, b = text.place(start), text.place(end)
            prefix, suffix = MARKS[0] + data[:a], MARKS[1] + data[b:]
            form, first = ("spm", suffix + prefix) if h4 % 100 < suffix_first_percent else ("psm", prefix + suffix)
            yield doc_id, text.chars, form, start, end - start, first + MARKS[2] + data[a:b]

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    return map_batches(docs, rows, schema, as_bytes=True).withColumn("output", F.col("output").cast("string"))


def restored(form: Column, output: Column) -> Column:
    """The text that `rearrange` made `output` from."""

    def parts(second: str) -> tuple[Column, Column, Column]:
        rest = F.substring_index(output, second, -1)
        first = F.substring_index(output, second, 1).substr(F.lit(len(PREFIX) + 1), F.length(output))
        return first, F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1)

    prefix, suffix, middle = parts(SUFFIX)
    by_suffix, by_prefix, by_middle = parts(PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(by_prefix, by_middle, by_suffix))
        .otherwise(output)
    )


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged, with digests of the result and of the text restored from it."""
    found = rearrange(documents(spark, folder))
    digests = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored(F.col("form"), F.col("output")), 256)}
    return found.withColumns(digests).drop("output")
