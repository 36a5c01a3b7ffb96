"""Personal data by bootstrapped contextual extraction.

Identifiers of known shapes are found first. They are the seeds: the words before them
become lexical patterns, and Spark scores the graph of patterns and identifiers in turns.
A pattern is trusted when nearly all identifiers it introduces are known to be of one kind;
what else trusted patterns introduce is then known as well.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, map_batches

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: A word that may identify someone: four or more digits, or a handle.
CANDIDATE = re.compile(r"(?<!\S)(?=(?:[^\s0-9]*[0-9]){4}|\S*@)\S+")
#: A pattern needs so many different known identifiers, and such a share of all it introduces.
SUPPORT, CONFIDENCE = 5, 0.9
TURNS = 2

Span = tuple[int, int, int]  # start, kind's number, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each starts as early as its local part allows."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
            at = text.find("@", free)
        else:
            free = at + 1
            at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_shapes(text: str) -> list[Span]:
    """Identifiers recognisable by shape alone, sorted; matches that fail a check are dropped."""
    found = [(start, 0, end) for start, end in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def mentions(text: str, known: list[Span]) -> Iterator[tuple[int, int, int, str, str]]:
    """Known identifiers and further candidates as start, kind's number or -1, end, value and pattern.

    The pattern is the two words before, in lower case and with digits masked; a mention
    without a word before it has none and is left out.
    """
    taken = 0
    more = [(m.start(), -1, m.end()) for m in CANDIDATE.finditer(text)] if DIGIT.search(text) or "@" in text else []
    for start, kind, end in sorted(known + more, key=lambda s: (s[0], -s[1])):
        if start < taken or kind < 0 and any(s < end and start < e for s, _, e in known):
            continue
        taken = end
        before = text[max(0, start - 80) : start].split()[-2:]
        if before:
            yield start, kind, end, text[start:end].lower(), DIGIT.sub("0", " ".join(before).lower())


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


SCHEMA = """doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string,
base array<struct<start:int,kind:int,end:int>>,
mentions array<struct<start:int,kind:int,end:int,value:string,pattern:string>>"""


def _scanned(rows: Iterable) -> Iterator[tuple]:
    names, more = ("start", "kind", "end"), ("start", "kind", "end", "value", "pattern")
    for doc_id, text in rows:
        known = known_shapes(text or "")
        counts = [sum(kind == k for _, kind, _ in known) for k in range(len(KINDS))]
        digest = hashlib.sha256(joined(known).encode()).hexdigest()
        near = [dict(zip(more, m)) for m in mentions(text or "", known)]
        yield doc_id, *counts, digest, [dict(zip(names, s)) for s in known], near


def discovered(found: DataFrame) -> DataFrame:
    """Kinds of identifiers that only trusted patterns reveal: `value`, `pattern` and `kind`.

    `found` has a row for each mention: `value`, `pattern` and `kind`, -1 where unknown.
    """
    pairs = found.groupBy("pattern", "value").agg(F.max("kind").alias("shape"))
    known = pairs.where("shape >= 0").groupBy("value").agg(F.max("shape").alias("kind"))
    trusted = None
    for _ in range(TURNS):
        graph = pairs.join(known, "value", "left")
        counts = graph.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        scored = counts.groupBy("pattern").agg(
            F.sum("n").alias("total"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top")
        )
        enough = (F.col("top.n") >= SUPPORT) & (F.col("top.n") >= CONFIDENCE * F.col("total"))
        trusted = scored.where(enough).select("pattern", F.col("top.kind").alias("kind"))
        told = pairs.where("shape < 0").join(trusted, "pattern").groupBy("value").agg(F.max("kind").alias("kind"))
        known = known.unionByName(told).groupBy("value").agg(F.max("kind").alias("kind")).checkpoint()
    return pairs.where("shape < 0").join(trusted, "pattern").select("pattern", "value", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts, digest and places of personal data in each text, one row per input row.

    The counts and `base_sha256` cover identifiers recognised by shape; `spans` also lists what
    trusted patterns revealed anywhere in the corpus. Null and empty texts have none.
    """
    scanned = map_batches(docs, _scanned, SCHEMA).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = scanned.select("row", F.inline("mentions"))
    new = found.where("kind < 0").drop("kind").join(discovered(found.drop("row")), ["pattern", "value"])
    more = new.groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return scanned.join(more, "row", "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.array_join(text, ",").alias("spans")
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    return find_personal_data(documents(spark, folder))
