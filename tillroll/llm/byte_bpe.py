"""Byte-level BPE by dynamic programming over byte prefixes.

For every prefix of a piece exactly one token can end its encoding: the one whose
neighbour before it, the last token of the shorter prefix, may stand next to it. Storing
that last token for each prefix gives the whole encoding by walking back from the end.
It also makes appends exact, and an edit only disturbs the table until it agrees with the
old one again.
"""

import base64
import hashlib
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, map_batches

#: How texts are cut into pieces that are encoded separately. \p{White_Space} stands for \s.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces, and pairs of tokens, that a worker remembers; more only costs memory.
REMEMBERED = 1 << 19
#: Longer pieces get a prefix table of their own instead of sharing the remembered prefixes.
LONG_PIECE = 100


class Vocabulary:
    """Tokens by rank, and which of them may stand side by side."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks))
        self.fits = lru_cache(REMEMBERED)(self.may_follow)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether `right` may stand behind `left`: merging their joined bytes gives back these two.

        Merging joins the neighbours that form the lowest rank, again and again, until none form
        a token. The answer is no as soon as a merge crosses the seam between the two.
        """
        data, seam = self.tokens[left] + self.tokens[right], len(self.tokens[left])
        parts, unknown = [data[i : i + 1] for i in range(len(data))], len(self.tokens)
        ranks = [self.ranks.get(a + b, unknown) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < unknown:
            at = ranks.index(lowest)
            if at + 1 == seam:
                return False
            seam -= at + 1 < seam
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            for i in range(max(0, at - 1), min(at + 1, len(ranks))):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], unknown)
        return len(parts) == 2


class Prefixes:
    """The last token of every prefix of a piece of bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _extend(self, start: int, end: int) -> None:
        """Stores the last tokens of the prefixes longer than `start`, up to `end` bytes."""
        data, last, ranks, fits = self.data, self.last, self.vocabulary.ranks, self.vocabulary.fits
        for at in range(start + 1, end + 1):
            for cut in range(max(0, at - self.vocabulary.longest), at):
                token = ranks.get(data[cut:at])
                if token is not None and (not cut or fits(last[cut], token)):
                    last.append(token)
                    break

    def append(self, data: bytes) -> None:
        """Adds bytes; what is stored for the old ones stays valid."""
        start = len(self.data)
        self.data += data
        self._extend(start, len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Puts `data` in place of the bytes from `start` to `end`.

        Prefixes up to the edit keep their tokens. Behind it the old tokens hold again once as
        many of them in a row agree as the longest token has bytes.
        """
        old, shift = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[: start + 1]
        agreed = 0
        for at in range(start + 1, len(self.data) + 1):
            if agreed >= self.vocabulary.longest:
                self.last += old[at - shift :]
                break
            self._extend(at - 1, at)
            behind = at - shift > end and at > start + len(data)
            agreed = agreed + 1 if behind and old[at - shift] == self.last[at] else 0

    def ids(self) -> list[int]:
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at])
            at -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Encoder(dict):
    """Maps pieces of text to their ids, packed as little-endian unsigned 32-bit integers.

    Pieces share the stored prefixes: a word that continues a known one costs one step.
    """

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.vocabulary = Vocabulary(rank_file)
        self.pieces = regex.compile(PATTERN)
        self.packed = [rank.to_bytes(4, "little") for rank in range(len(self.vocabulary.tokens))]
        self.prefixes: dict[bytes, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if len(self.prefixes) >= REMEMBERED:
            self.prefixes.clear()
            self.clear()
        if len(data) <= LONG_PIECE:
            packed = self._prefix(data)
        else:
            packed = np.array(Prefixes(self.vocabulary, data).ids(), "<u4").tobytes()
        self[piece] = packed
        return packed

    def _prefix(self, data: bytes) -> bytes:
        """Ids of a prefix; the last four bytes are its last token."""
        found = self.prefixes.get(data)
        if found is not None:
            return found
        ranks, packed, fits = self.vocabulary.ranks, self.packed, self.vocabulary.fits
        for cut in range(max(0, len(data) - self.vocabulary.longest), len(data)):
            token = ranks.get(data[cut:])
            if token is None:
                continue
            before = self._prefix(data[:cut]) if cut else b""
            if not cut or fits(int.from_bytes(before[-4:], "little"), token):
                found = self.prefixes[data] = before + packed[token]
                return found
        raise ValueError("the vocabulary lacks single bytes")

    def encode(self, text: str) -> bytes:
        return b"".join([self[piece] for piece in self.pieces.findall(text)])

    def decode(self, packed: bytes) -> bytes:
        tokens = self.vocabulary.tokens
        return b"".join([tokens[i] for i in np.frombuffer(packed, "<u4").tolist()])


_encoders: dict[str, Encoder] = {}


def encoder(rank_file: bytes) -> Encoder:
    """One encoder for each vocabulary and Python process."""
    key = hashlib.sha256(rank_file).hexdigest()
    if key not in _encoders:
        _encoders[key] = Encoder(rank_file)
    return _encoders[key]


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """`doc_id`, `n_tokens` and `ids`, the text's token ids packed as little-endian 32-bit integers.

    Null encodes like the empty text, to no ids. Repeated rows are encoded each.
    """

    def rows(batch: Iterable) -> Iterable:
        own = encoder(rank_file)
        for doc_id, text in batch:
            ids = own.encode(text or "")
            yield doc_id, len(ids) // 4, ids

    return map_batches(docs, rows, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """`doc_id` and `text` as UTF-8 bytes, from `doc_id` and packed `ids`; null decodes to nothing."""

    def rows(batch: Iterable) -> Iterable:
        own = encoder(rank_file)
        return ((doc_id, own.decode(ids or b"")) for doc_id, ids in batch)

    return map_batches(encoded.select("doc_id", F.col("ids").alias("text")), rows, "doc_id long, text binary", as_bytes=True)


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to, one row per input row."""

    def rows(batch: Iterable) -> Iterable:
        own = encoder(rank_file)
        for doc_id, text in batch:
            ids = own.encode(text or "")
            decoded = own.decode(ids)
            yield doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return map_batches(docs, rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    return token_digests(documents(spark, folder), read_ranks())
