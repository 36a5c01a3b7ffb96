"""Finds passages that documents share, whatever they are made of: words or bytes.

A text is an array of codes. Among the short grams inside a window the one with the least
hash is the window's anchor; equal windows have equal anchors. Neighbouring windows with one
anchor form a segment. Three passes follow:

1. Anchors are counted in buckets, and those that several documents have are kept in a filter
   of fixed size, which is broadcast. Its errors only add segments to look at.
2. Segments with such anchors are dealt out by anchor, so all places of a window meet.
3. Equal segments are resolved at once. Different ones that may share a window go to a
   `resolver`, which finds what they share in part.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.jaccard_join import mixed

#: Size of the filter of shared anchors, in bits. It bounds what is broadcast, at any input size.
FILTER_BITS = 1 << 28
#: Codes worked on at a time; longer texts are taken whole.
CHUNK = 1 << 20
#: Odd multiplier of the rolling hashes.
FACTOR = 0x9E3779B97F4A7C15


class Kind(NamedTuple):
    """What passages are made of."""

    encode: Callable[[bytes], np.ndarray]  # codes of a UTF-8 text
    dtype: type  # of the codes
    window: int  # codes in the shortest passage that counts
    gram: int  # codes in an anchor


#: Takes codes, where each segment starts in them (and the end), and the segments' documents, in
#: ascending order. Gives segment numbers, starts and ends of what also stands in an earlier document.
Resolver = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def rolling(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` codes that start at each place, put together from halves."""
    part, reach, found, done = codes.astype(np.uint64), 1, None, 0

    def joined(left: np.ndarray, right: np.ndarray, offset: int, length: int) -> np.ndarray:
        n = max(0, len(right) - offset)
        return left[:n] * np.uint64(pow(FACTOR, length, 1 << 64)) + right[offset:]

    while True:
        if size & reach:
            found = part if found is None else joined(found, part, done, reach)
            done += reach
        if done == size:
            return mixed(found)
        part, reach = joined(part, part, reach, reach), 2 * reach


def segments(codes: np.ndarray, owner: np.ndarray, kind: Kind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and length of every segment; `owner` tells which text a code belongs to."""
    width = kind.window - kind.gram + 1
    if len(codes) < kind.window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least, reach = rolling(codes, kind.gram), 1
    while reach < width:  # least of ever wider stretches
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = owner[: len(least)] == owner[kind.window - 1 :]
    first = np.ones(len(least), bool)
    first[1:] = (least[1:] != least[:-1]) | (owner[1 : len(least)] != owner[: len(least) - 1])
    at = np.arange(len(least))
    begun = np.maximum.accumulate(np.where(first, at, 0))
    first |= (at - begun) % width == 0  # texts that repeat themselves would make endless segments
    starts = np.flatnonzero(first & inside)
    stops = np.flatnonzero(np.append(first | ~inside, True))
    windows = stops[np.searchsorted(stops, starts, "right")] - starts
    return mixed(least[starts] + np.uint64(7)), starts, windows + kind.window - 1


def _chunks(batches: Iterable[pd.DataFrame], kind: Kind) -> Iterator[tuple[np.ndarray, ...]]:
    """Codes, each code's text number, and the texts' ids, checksums and first codes."""
    held: list[tuple[int, int, np.ndarray]] = []

    def joined() -> tuple[np.ndarray, ...]:
        lengths = np.array([len(c) for _, _, c in held])
        ids, sums = np.array([i for i, _, _ in held], np.int64), np.array([s for _, s, _ in held], np.int64)
        owner = np.repeat(np.arange(len(held), dtype=np.int32), lengths)
        return np.concatenate([c for _, _, c in held]), owner, ids, sums, np.cumsum(lengths) - lengths

    size = 0
    for pdf in batches:
        for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
            codes = kind.encode(text)
            held.append((doc_id, crc32(text), codes))
            size += len(codes)
            if size >= CHUNK:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def _packed(codes: np.ndarray) -> bytes:
    """The codes, compressed: segments overlap, so their codes are most of what is shuffled."""
    return pa.compress(codes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype)


def _cut(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each bucket's rows begin in sorted bucket numbers, and the end."""
    begins = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])) if len(buckets) else np.empty(0, int)
    return begins, np.append(begins[1:], len(buckets))


def _shared_anchors(texts: DataFrame, kind: Kind, bits: int) -> bytes:
    """The filter: a bit for every anchor that two or more documents have."""
    buckets = 1 << bits

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, owner, ids, _, _ in _chunks(batches, kind):
            found, starts, _ = segments(codes, owner, kind)
            order = np.argsort(found)
            found, docs = found[order], ids[owner[starts[order]]]
            begins, _ = _cut(found)
            if not len(begins):
                continue
            several = np.minimum.reduceat(docs, begins) < np.maximum.reduceat(docs, begins)
            found = np.repeat(found[begins], 1 + several)  # twice stands for two or more documents
            bucket = (found >> np.uint64(64 - bits)).astype(np.int64)
            short = (found >> np.uint64(32 - bits)).astype(np.uint32)
            rows = [(bucket[a], short[a:b].tobytes()) for a, b in zip(*_cut(bucket))]
            yield pd.DataFrame(rows, columns=["bucket", "anchors"])

    def shared(pdf: pd.DataFrame) -> pd.DataFrame:
        found = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in pdf["anchors"]]))
        hits = found[1:][found[1:] == found[:-1]]
        flags = np.zeros(FILTER_BITS >> bits, bool)
        flags[(hits.astype(np.uint64) * np.uint64(len(flags))) >> np.uint64(32)] = True
        return pd.DataFrame({"bucket": [pdf["bucket"].iloc[0]], "flags": [np.packbits(flags).tobytes()]})

    dealt = texts.mapInPandas(anchors, "bucket long, anchors binary")
    slices = dealt.groupBy("bucket").applyInPandas(shared, "bucket long, flags binary")
    size = FILTER_BITS >> bits >> 3
    whole = bytearray(buckets * size)
    for row in slices.toLocalIterator():
        whole[row["bucket"] * size : (row["bucket"] + 1) * size] = row["flags"]
    return bytes(whole)


def _shared_in_part(codes: np.ndarray, offset: np.ndarray, length: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """Numbers of the segments with a window that another document's segment may hold as well."""
    held = codes[ranges(offset, length)]
    segment = np.repeat(np.arange(len(length)), length)
    if len(held) < window:
        return np.empty(0, np.int64)
    whole = np.flatnonzero(segment[: len(held) - window + 1] == segment[window - 1 :])
    value, segment = rolling(held, window)[whole], segment[whole]
    order = np.argsort(value)
    begins, ends = _cut(value[order])
    docs = doc[segment[order]]
    several = np.minimum.reduceat(docs, begins) < np.maximum.reduceat(docs, begins)
    return np.unique(segment[order[np.repeat(several, ends - begins)]])


def _resolved(pdf: pd.DataFrame, kind: Kind, resolver: Resolver) -> pd.DataFrame:
    """Places in one bucket that repeat a window of an earlier document."""
    start, length = (
        np.concatenate([np.frombuffer(x, t) for x in pdf[c]]) for c, t in (("start", np.int32), ("length", np.uint16))
    )
    texts = [
        (np.frombuffer(d, np.int64), np.frombuffer(s, np.uint32), np.frombuffer(t, np.uint32))
        for d, s, t in zip(pdf["docs"], pdf["sums"], pdf["text"])
    ]
    doc = np.concatenate([d[t] for d, _, t in texts])
    text = np.concatenate([s[t] for _, s, t in texts]).astype(np.int64)
    sizes = [int(np.frombuffer(x, np.uint16).sum()) for x in pdf["length"]]
    codes = np.concatenate([_unpacked(x, size, kind.dtype) for x, size in zip(pdf["codes"], sizes)])
    length = length.astype(np.int64)
    offset = np.cumsum(length) - length
    within = np.arange(len(codes)) - np.repeat(offset, length)
    content = np.add.reduceat(mixed(codes.astype(np.uint64) + (within.astype(np.uint64) << np.uint64(33))), offset)
    order = np.lexsort((doc, content))
    new = np.append(True, content[order][1:] != content[order][:-1])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]  # the earliest place of an equal segment
    again = order[doc[order] > doc[first]]
    found = [(doc[again], text[again], start[again], start[again] + length[again])]
    # what the earliest documents of different segments share in part
    early = order[doc[order] == doc[first]]
    left = early[_shared_in_part(codes, offset[early], length[early], doc[early], kind.window)]
    if len(left):
        left = left[np.argsort(doc[left], kind="stable")]
        which, begin, end = resolver(codes[ranges(offset[left], length[left])], np.append(0, np.cumsum(length[left])), doc[left])
        at = left[which]
        found.append((doc[at], text[at], start[at] + begin, start[at] + end))
    doc, text, begin, end = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((text, doc))
    cuts = np.stack([begin[order], end[order]], axis=1).astype(np.int32)
    both = np.stack([doc[order], text[order]], axis=1)
    begins = np.flatnonzero(np.append(True, (both[1:] != both[:-1]).any(axis=1))) if len(both) else []
    rows = zip(begins, np.append(begins[1:], len(both)))
    out = [(doc[order[a]], text[order[a]], cuts[a:b].tobytes()) for a, b in rows]
    return pd.DataFrame(out, columns=["doc_id", "sum", "cuts"])


def repeated_places(docs: DataFrame, kind: Kind, resolver: Resolver) -> DataFrame:
    """`doc_id`, `sum` (the text's CRC-32) and `cuts`, packed pairs of where stretches begin and end.

    Stretches count in codes and only hold windows that also start in a document with a smaller
    id. They may overlap, and a text may have several rows.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    # buckets follow the input's partitions, so that each stays as small at any input size
    bits = min(16, max(6, (2 * texts.rdd.getNumPartitions()).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(_shared_anchors(texts, kind, bits))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flags = np.frombuffer(shared.value, np.uint8)
        per_bucket = np.uint64(FILTER_BITS >> bits)
        for codes, owner, ids, sums, begins in _chunks(batches, kind):
            anchor, start, length = segments(codes, owner, kind)
            bucket = anchor >> np.uint64(64 - bits)
            short = (anchor >> np.uint64(32 - bits)) & np.uint64(0xFFFFFFFF)
            bit = bucket * per_bucket + ((short * per_bucket) >> np.uint64(32))
            keep = np.flatnonzero((flags[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7)).astype(np.uint8))) & 1)
            keep = keep[np.argsort(bucket[keep], kind="stable")]
            start, length, bucket = start[keep], length[keep], bucket[keep].astype(np.int64)
            text = owner[start]
            place = (start - begins[text]).astype(np.int32)
            out = []
            for a, b in zip(*_cut(bucket)):
                held, number = np.unique(text[a:b], return_inverse=True)
                columns = (
                    *(place[a:b], length[a:b].astype(np.uint16), ids[held], sums[held].astype(np.uint32)),
                    number.astype(np.uint32),
                )
                out.append((bucket[a], *(c.tobytes() for c in columns), _packed(codes[ranges(start[a:b], length[a:b])])))
            yield pd.DataFrame(out, columns=["bucket", "start", "length", "docs", "sums", "text", "codes"])

    columns = "start binary, length binary, docs binary, sums binary, text binary, codes binary"
    return (
        texts.mapInPandas(deal, f"bucket long, {columns}")
        .groupBy("bucket")
        .applyInPandas(lambda pdf: _resolved(pdf, kind, resolver), "doc_id long, sum long, cuts binary")
    )


def with_repeats(docs: DataFrame, kind: Kind, resolver: Resolver) -> DataFrame:
    """`doc_id`, `text`, its `size` and `cuts`, the packed stretches to remove; every row of `docs` stays.

    Texts are compressed, as all of them are shuffled; `opened` reads the rows.
    """
    cuts = repeated_places(docs, kind, resolver).groupBy("doc_id", "sum").agg(F.collect_list("cuts").alias("cuts"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, total, texts = batch.columns
            held = [text or b"" for text in texts.to_pylist()]
            packed = pa.array([text and pa.compress(text, codec="zstd", asbytes=True) for text in held], pa.binary())
            sizes = pa.array(map(len, held), pa.int64())
            yield pa.RecordBatch.from_arrays([doc_id, total, packed, sizes], ["doc_id", "sum", "text", "size"])

    text = F.col("text").cast("binary")
    texts = docs.select("doc_id", F.crc32(text).alias("sum"), text.alias("text"))
    packed = texts.mapInArrow(pack, "doc_id long, sum long, text binary, size long")
    return packed.join(cuts, ["doc_id", "sum"], "left").select("doc_id", "text", "size", "cuts")


def opened(pdf: pd.DataFrame) -> Iterator[tuple]:
    """`doc_id`, text as bytes (empty for null) and `cuts` of rows that `with_repeats` made."""
    for doc_id, text, size, cuts in pdf.itertuples(index=False):
        yield doc_id, pa.decompress(text, int(size), codec="zstd", asbytes=True) if text else b"", cuts


def covered(size: int, cuts: Iterable[bytes] | None) -> np.ndarray:
    """Which of `size` codes lie in any stretch."""
    change = np.zeros(size + 1, np.int64)
    if cuts is not None:
        begin, end = np.frombuffer(b"".join(cuts), np.int32).reshape(-1, 2).T
        np.add.at(change, begin, 1)
        np.subtract.at(change, end, 1)
    return np.cumsum(change[:-1]) > 0
