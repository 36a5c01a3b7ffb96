"""Secret scans through nested encodings.

A worklist holds layers of text. Each is searched for secrets and for encoded parts (URL
escapes, Unicode escapes, base64, compressed bytes), whose decoded text joins the worklist
until nothing new appears. Every find is mapped back to where it, or the encoded part that
holds it, stands in the original text.
"""

import base64
import binascii
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.texts import documents, map_batches

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

URL = re.compile(r"(?:[A-Za-z0-9._~+/=&?:-]*%[0-9A-Fa-f]{2})+[A-Za-z0-9._~+/=&?:-]*")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+(?:[^\s\\]|\\u[0-9A-Fa-f]{4})*")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: A compressed part that grows beyond this is reported as no text, so that no worker's memory bursts.
LARGEST_LAYER = 64 << 20


class Layer(NamedTuple):
    text: str
    start: int  # where the encoded part stands in the original text
    end: int


def secrets(text: str) -> Iterable[tuple[str, int, int]]:
    """Secrets written plainly in a text, leftmost and non-overlapping for each kind."""
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def inflated(data: bytes) -> bytes | None:
    """Decompressed gzip or zlib data; None if it is neither, or damaged, or too large."""
    unpacker = zlib.decompressobj(wbits=47)
    try:
        found = unpacker.decompress(data, LARGEST_LAYER)
    except zlib.error:
        return None
    return found if unpacker.eof else None


def as_text(data: bytes) -> str | None:
    """The text that bytes hold, directly or compressed; None if they hold no readable text."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        data = inflated(data) or data
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and not re.search(r"[\x00-\x08\x0E-\x1F\x7F]", text) else None


def decoded_parts(text: str) -> Iterable[tuple[str, int, int]]:
    """Each encoded part that decodes to readable text, with its place.

    Base64 inside an escaped part is left to that part's own layer, where it is whole.
    """
    escaped = []
    if "%" in text:
        for m in URL.finditer(text):
            if found := as_text(unquote_to_bytes(m[0])):
                escaped.append((*m.span(), found))
    if "\\u" in text:
        for m in UNICODE.finditer(text):
            plain = re.sub(r"\\u([0-9A-Fa-f]{4})", lambda x: chr(int(x[1], 16)), m[0])
            escaped.append((*m.span(), plain.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")))
    escaped.sort()
    yield from ((found, start, end) for start, end, found in escaped)
    for m in BASE64.finditer(text):
        before = bisect_right(escaped, m.start(), key=lambda part: part[0])
        if before and m.end() <= escaped[before - 1][1]:
            continue
        packed = m[0].rstrip("=").translate({45: "+", 95: "/"})
        try:
            data = base64.b64decode(packed + "=" * (-len(packed) % 4))
        except binascii.Error:
            continue
        if found := as_text(data):
            yield found, *m.span()


def scan(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain finds and all finds as sorted (start, kind's number, end), in code points; null has none."""
    text = text or ""
    plain = sorted((start, KINDS.index(kind), end) for kind, start, end in secrets(text))
    found, seen = set(plain), set()
    work = [Layer(*part) for part in decoded_parts(text)]
    while work:
        layer = work.pop()
        key = (hashlib.sha256(layer.text.encode("utf-8", "replace")).digest(), layer.start, layer.end)
        if key in seen:  # a cycle, or the same content once more in the same place
            continue
        seen.add(key)
        found.update((layer.start, KINDS.index(kind), layer.end) for kind, _, _ in secrets(layer.text))
        work += [Layer(inner, layer.start, layer.end) for inner, _, _ in decoded_parts(layer.text)]
    return plain, sorted(found)


def joined(spans: list[tuple[int, int, int]], kinds: tuple[str, ...] = KINDS) -> str:
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts, digest and places of the secrets in each text, one row per input row.

    `n_assign`, `n_access`, `n_hex` and `base_sha256` cover plainly written secrets; `spans` also
    lists those inside encoded parts, at the place of the part. Null and empty texts have none.
    """

    def rows(batch: Iterable) -> Iterable:
        for doc_id, text in batch:
            plain, found = scan(text)
            counts = [sum(kind == k for _, kind, _ in plain) for k in range(len(KINDS))]
            yield doc_id, *counts, hashlib.sha256(joined(plain).encode()).hexdigest(), joined(found)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_batches(docs, rows, schema)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    return find_secrets(documents(spark, folder))
