"""Near-duplicate lines by a segment-partition edit join.

Lines count as equal if a few edits turn one into the other, more of them the longer the
lines are. For up to k edits a line is indexed under k + 1 segments, half of them counted from
its start and half from its end. On one of the two sides there are fewer edits than segments,
so some segment there is untouched and has at most as many edits before it, seen from that end, as
segments. It therefore moved by no more places than that. Both lines take the segment from
the marks of a ruler whose differences are all those shifts, so that one mark of each meets.
Where many lines meet, only those of like length are compared. Of the lines that meet, those
whose counts of characters and sketches allow so few edits are verified by a banded edit
distance. Everything is built-in expressions.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, let, small_side

#: One edit is allowed for so many characters of the shorter line. In lines shorter than this
#: one edit may change the meaning, so only equal ones are duplicates.
CHARS_PER_EDIT = 24
#: As many as it takes to replace a word or a date; more would change what a line says.
MOST_EDITS = 6
#: So much of a copy's text stands in earlier documents, and so alike are its length and its original's.
COPY_SHARE = 0.8
#: The original alone has so much of it.
ORIGINAL_SHARE = 0.5
#: Marks whose differences are all numbers up to each place in the list.
RULERS = [(0,), (0, 1), (0, 1, 2), (0, 1, 3)]
#: Where more lines meet, each is compared with those of like length only.
SMALL_BUCKET = 256
#: Characters of the lines in a block, each of which is compared with another line by itself.
BLOCK_CHARS = 1 << 18
#: So many bits of a line's sketch may change with one edit.
BITS_PER_EDIT = 4
BROADCAST_ROWS = 500_000
#: Size of the table of bits that tells which keys may be shared: at most so many rows of 64 bits.
FILTER_ROWS = 1 << 20
#: Characters that are counted in each line.
COUNTED = {"common": " etaoinshrdlucmf", "rare": "gpwybvkz01235789"}
#: What is known of each different line: its hash, first place, length and counts of characters.
LINE = ("code", "first", "chars", *COUNTED)


def lines(docs: DataFrame) -> DataFrame:
    """`doc_id`, `line_no` (from 0), `line` and its hash `code`, for lines with a word."""
    split = docs.where("doc_id is not null").select(
        "doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )
    return split.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("code", F.xxhash64("line"))


def _edits(length: Column) -> Column:
    """How many edits may separate a line of this length from a longer one."""
    return F.least(F.floor(length / CHARS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")


def _level(length: Column) -> Column:
    """The least length of the lines that are cut like one of this length."""
    longest = CHARS_PER_EDIT * MOST_EDITS
    return F.when(length >= 2 * longest, 2 * longest).otherwise(_edits(length) * CHARS_PER_EDIT)


def _marks() -> Column:
    """`number` of each segment, a `mark` to take it from and the `reach` of its last mark.

    Odd segments count from the line's end.
    """
    marks = [(number, mark, ruler[-1]) for number in range(MOST_EDITS + 1) for ruler in [RULERS[number // 2]] for mark in ruler]
    return F.array(*(F.struct(F.lit(n).alias("number"), F.lit(m).alias("mark"), F.lit(r).alias("reach")) for n, m, r in marks))


def _ends() -> tuple[Column, Column]:
    """`head` and `tail` of a line, as far as segments reach: at most four of seven are counted from one end."""
    reach = CHARS_PER_EDIT * (MOST_EDITS + 1)
    tail = F.when(F.length("line") > reach, F.substring("line", -reach, reach)).otherwise(F.col("line"))
    return F.substring("line", 1, reach).alias("head"), tail.alias("tail")


def _segment(from_end: Column, skipped: Column, size: Column) -> Column:
    return F.when(from_end, F.substring("tail", -(skipped + size), size)).otherwise(F.substring("head", skipped + 1, size))


def _keyed(found: DataFrame) -> DataFrame:
    """`code`, `level`, `number` and `key` of each segment from each mark.

    Each key is a row from the start, as code for all of them at once is too long to be compiled.
    """
    length = F.length("line")
    shorter = F.greatest(length - MOST_EDITS, F.lit(CHARS_PER_EDIT))  # the shortest line that may be near
    levels = found.where(length >= CHARS_PER_EDIT).select(
        "code", *_ends(), F.explode(F.array_distinct(F.array(_level(length), _level(shorter)))).alias("level")
    )
    most = _edits(F.col("level"))
    size = F.floor(F.col("level") / (most + 1)).cast("int")
    skipped = F.col("size") * F.shiftright("number", 1) + F.col("mark")
    part = _segment(F.col("number") % 2 == 1, skipped, F.col("size") - F.col("reach"))
    return (
        levels.select("code", "head", "tail", "level", most.alias("most"), size.alias("size"))
        .select("*", F.inline(_marks()))
        .where("number <= most")
        .select("code", "level", "number", F.xxhash64("number", "level", part).alias("key"))
    )


def _near(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The different `code`s of the pairs `code` and `other` whose lines are near each other, each with its least `source`."""
    pairs = pairs.distinct().checkpoint()
    codes = pairs.select("code").union(pairs.select("other")).distinct().checkpoint()
    wanted = texts.select("code", "line").join(small_side(codes, BROADCAST_ROWS), "code", "left_semi")
    both = pairs.join(wanted, "code").join(wanted.toDF("other", "other_line"), "other")
    most = _edits(F.least(F.length("line"), F.length("other_line")))
    near = both.where(F.call_function("levenshtein", "line", "other_line", most) >= 0)
    return near.groupBy("code").agg(F.min("source").alias("source"))


def _may_be_near(line: str, other: str, of: Callable[[str], Column] = F.col) -> Column:
    """Whether lengths and sketches allow that a few edits separate two lines; a no is certain.

    `of` gives the value of a name.
    """
    most = _edits(F.least(of(f"{line}chars"), of(f"{other}chars")))
    changed = F.bit_count(of(f"{line}sketch").bitwiseXOR(of(f"{other}sketch")))
    return (F.abs(of(f"{line}chars") - of(f"{other}chars")) <= most) & (changed <= BITS_PER_EDIT * most)


def _counts(characters: str) -> Column:
    """How often a line has each of 16 characters, in four bits each; one more or less changes one bit.

    The four bits fill up from one side and then empty from the same side, so they repeat after eight.
    """
    codes = sum(code << 4 * n for n, code in enumerate((0, 1, 3, 7, 15, 14, 12, 8)))
    found = (F.octet_length("line") - F.octet_length(F.replace("line", F.lit(c), F.lit(""))) for c in characters)
    bits = (F.call_function("shiftright", F.lit(codes).cast("long"), (n % 8) * 4).bitwiseAND(15) for n in found)
    return reduce(Column.bitwiseOR, (F.shiftleft(b, 4 * i) for i, b in enumerate(bits)))


def _counts_may_be_near(of: Callable[[str], Column] = F.col) -> Column:
    """Whether lengths and counts allow that a few edits separate two lines.

    A replaced character changes two counts, one that is put in or taken out one count and the length.
    """
    most = _edits(F.least(of("chars"), of("other_chars")))
    longer = F.abs(of("chars") - of("other_chars"))
    changed = (F.bit_count(of(c).bitwiseXOR(of(f"other_{c}"))) for c in COUNTED)
    return (longer <= most) & (sum(changed) <= 2 * most - longer)


def _others(columns: tuple[str, ...], prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}{c}").alias(f"other_{c}") for c in columns]


def _sourced(pairs: DataFrame) -> DataFrame:
    return pairs.select("code", F.col("other_code").alias("other"), F.col("other_first.doc_id").alias("source"))


def _near_earliest(met: DataFrame, texts: DataFrame) -> DataFrame:
    """The `code`s near the earliest line that they met, with the document of that line as `source`."""
    earliest = met.groupBy("key").agg(F.min(F.struct("first", "code", "chars", *COUNTED)).alias("earliest"))
    pairs = met.join(earliest.select("key", *_others(LINE, "earliest.")), "key").where(F.col("code") != F.col("other_code"))
    return _near(_sourced(pairs.where(_counts_may_be_near())), texts)


def _is_near(of: Callable[[str], Column] = F.col) -> Column:
    """Whether a line is near an earlier one, whose columns start with `other_`; a no under all shared keys but the first."""
    most = _edits(F.least(of("chars"), of("other_chars")))
    maybe = (of("other_first") < of("first")) & _counts_may_be_near(of) & _may_be_near("", "other_", of)
    first_shared = F.array_min(F.array_intersect(of("keys"), of("other_keys"))) == of("key")
    return maybe & first_shared & (F.call_function("levenshtein", of("line"), of("other_line"), most) >= 0)


def _first_near(others: str) -> Column:
    """The document of the first line in the array `others` that is earlier than this one and near it."""

    def source(other: Column) -> Column:
        near = _is_near(lambda name: other[name] if name.startswith("other_") else F.col(name))
        return F.when(near, other["other_first"]["doc_id"])

    nothing = F.get(F.slice(others, 1, 0), 0)["other_first"]["doc_id"]  # null, in the type of the ids
    return F.aggregate(others, nothing, lambda found, other: F.coalesce(found, source(other)))


def _near_any(left: DataFrame, near: DataFrame, texts: DataFrame) -> DataFrame:
    """The `code`s near any earlier line that they met, less those in `near`, with the least document of such a line as `source`.

    `left` also has `n`, the number of lines under the key, and `blocks`, into how many blocks
    they are dealt. However many lines are near each other, there are no rows for their pairs:
    a semi-join finds the lines that are near any, and these are then joined to whole blocks.
    """
    keys = left.groupBy("code").agg(F.collect_set("key").alias("keys")).checkpoint()
    held = texts.join(small_side(keys, BROADCAST_ROWS), "code").select("code", "line", "keys", _sketch().alias("sketch"))
    # two lines whose lengths differ by no more than the most edits share one of two bands
    width = 2 * MOST_EDITS
    bands = F.array(2 * F.floor(F.col("chars") / width), 2 * F.floor((F.col("chars") + MOST_EDITS) / width) + 1)
    band = F.explode(F.when(F.col("n") > SMALL_BUCKET, bands).otherwise(F.array(F.lit(-1).cast("long"))))
    dealt = left.join(held, "code").select("key", *LINE, "line", "sketch", "keys", "blocks", band.alias("band")).checkpoint()
    block = ["key", "band", "block"]
    others = dealt.select("key", "band", F.pmod("code", "blocks").alias("block"), *_others(("first", "chars", *COUNTED, "sketch", "keys", "line")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    ones = dealt.join(small_side(near, BROADCAST_ROWS), "code", "left_anti").withColumn("block", every)
    same_block = [F.col(c) == F.col(f"other_{c}") for c in block]
    found = ones.join(others.withColumnsRenamed({c: f"other_{c}" for c in block}), [*same_block, _is_near()], "left_semi").checkpoint()
    wanted = others.join(small_side(found.select(*block).distinct().checkpoint(), BROADCAST_ROWS), block)
    arrays = wanted.groupBy(*block).agg(F.sort_array(F.collect_list(F.struct(*wanted.columns[3:]))).alias("others"))
    return found.join(arrays, block).groupBy("code").agg(F.min(_first_near("others")).alias("source"))


def _of_keys(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of `keyed` whose `key` is among `keys`.

    Most others are discarded before the shuffle by a table with a bit for each remainder of
    the keys. Its size is fixed; the more keys there are, the fewer rows it discards.
    """
    word = F.pmod("key", F.lit(FILTER_ROWS))
    bit = F.shiftrightunsigned("key", 20).bitwiseAND(63).cast("int")
    bits = keys.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    maybe = keyed.join(F.broadcast(bits), word == F.col("word")).where(F.getbit("bits", bit) == 1).drop("word", "bits")
    return maybe.join(small_side(keys, BROADCAST_ROWS), "key")


def _sketch() -> Column:
    """64 bits of a line, set if an odd number of its pairs of neighbouring characters falls on them.

    An edit takes away or adds four pairs at most, so it changes no more than `BITS_PER_EDIT` bits.
    """
    chars = F.split("line", "")

    def bit(one: Column, following: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(one, following).bitwiseAND(63))

    pairs = let(chars, lambda c: F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c)), bit))
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda bits, one: bits.bitwiseXOR(one))


def _met(found: DataFrame) -> DataFrame:
    """`key`, `code`, `level` and `number` of the segments that different lines share.

    To find the shared keys, 40 bits of each key and 32 of its line are shuffled; a key that only
    seems to be shared adds a line to compare.
    """
    keyed = _keyed(found).withColumnRenamed("key", "whole").withColumn("key", F.shiftrightunsigned("whole", 24))
    shared = (
        keyed.select("key", F.shiftright("code", 32).cast("int").alias("line"))
        .repartition("key")  # most keys stand alone, so counting before the shuffle would only widen the rows
        .groupBy("key")
        .agg(F.min("line").alias("least"), F.max("line").alias("most"))
        .where("least < most")
        .select("key")
    )
    return (
        _of_keys(keyed, shared.checkpoint())
        .groupBy(F.col("whole").alias("key"), "code")
        .agg(F.min("level").alias("level"), F.min("number").alias("number"))
    )


def near_lines(found: DataFrame, firsts: DataFrame) -> DataFrame:
    """The `code` of each line that is near a different one with an earlier first place, whose document is `source`.

    `found` comes from `lines`, `firsts` has `code` and `first`. Lines that meet are compared
    with the earliest among them; only those that are not near it are compared with the others.
    Where every later line is near the earliest, nothing is left to compare.
    """
    met = _met(found).join(firsts.select("code", "first"), "code").checkpoint()
    codes = met.select(F.col("code").alias("key")).distinct().checkpoint()
    texts = _of_keys(found.select(F.col("code").alias("key"), "line"), codes).dropDuplicates(["key"])
    counts = (_counts(characters).alias(name) for name, characters in COUNTED.items())
    texts = texts.select(F.col("key").alias("code"), "line", F.length("line").alias("chars"), *counts).checkpoint()
    met = met.join(small_side(texts.drop("line"), BROADCAST_ROWS), "code").checkpoint()
    near = _near_earliest(met, texts).checkpoint()
    unsettled = (
        met.select("key", "code", "first", "chars")
        .join(small_side(near, BROADCAST_ROWS), "code", "left")
        .groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.least(F.count("*"), F.ceil(F.sum("chars") / BLOCK_CHARS)).alias("blocks"),
            F.min("first").alias("earliest"),
            F.max(F.when(F.col("source").isNull(), F.col("first"))).alias("last"),
            F.bit_xor("code").alias("members"),
            F.bit_xor(F.xxhash64("code")).alias("again"),
        )
        .where("n > 2 and last > earliest")
        .groupBy("n", "blocks", "members", "again")  # where the same lines meet under several keys, one is enough
        .agg(F.min("key").alias("key"))
        .select("key", "n", "blocks")
        .checkpoint()
    )
    left = met.join(small_side(unsettled, BROADCAST_ROWS), "key").checkpoint()
    return near.union(_near_any(left, near, texts))


def repeated_lines(found: DataFrame) -> DataFrame:
    """For each line hash that repeats: `first`, its first place, and `source`, the document of an earlier near line if any.

    Places are (doc_id, line_no) pairs. A line at its `first` place stays unless it has a `source`.
    """
    place = F.struct("doc_id", "line_no")
    firsts = found.groupBy("code").agg(F.min(place).alias("first"), F.count("*").alias("n")).checkpoint()
    return (
        firsts.join(near_lines(found, firsts), "code", "left")
        .where("n > 1 or source is not null")
        .select("code", "first", "source")
    )


def judged_lines(docs: DataFrame) -> DataFrame:
    """Lines with a word and whether each `repeats` an equal or near line in an earlier place.

    `near` tells that it repeats a near line; `source` is the document of the earlier line.
    """
    found = lines(docs)
    placed = found.select("doc_id", "line_no", "code", F.length("line").alias("chars"))
    marked = placed.join(small_side(repeated_lines(found).checkpoint(), BROADCAST_ROWS), "code", "left")
    near = F.col("source").isNotNull()
    repeats = F.coalesce(near | (F.col("first") < F.struct("doc_id", "line_no")), F.lit(False))
    return marked.select(
        "doc_id",
        "line_no",
        "code",
        "chars",
        repeats.alias("repeats"),
        near.alias("near"),
        F.when(repeats, F.coalesce("source", "first.doc_id")).alias("source"),
    )


def judged_documents(docs: DataFrame) -> DataFrame:
    """Per id with lines: `n_lines`, `n_repeated`, `n_near`, `is_copy` and `cut`, the hashes of repeated lines and their numbers.

    A copy has at least four fifths of its characters in lines of other documents, half of all
    in lines of a single one, its original, and the lengths of the two are as much alike.
    """
    of_source = judged_lines(docs).groupBy("doc_id", "source").agg(
        F.count("*").alias("n"),
        F.count_if("near").alias("n_near"),
        F.sum("chars").alias("chars"),
        F.collect_set(F.when(F.col("repeats"), F.xxhash64("code", "line_no"))).alias("cut"),
    )
    elsewhere = F.col("source") != F.col("doc_id")
    judged = (
        of_source.groupBy("doc_id")
        .agg(
            F.sum("n").alias("n_lines"),
            F.coalesce(F.sum(F.when(F.col("source").isNotNull(), F.col("n"))), F.lit(0)).alias("n_repeated"),
            F.sum("n_near").alias("n_near"),
            F.sum("chars").alias("chars"),
            F.sum(F.when(elsewhere, F.col("chars"))).alias("elsewhere"),
            F.max(F.when(elsewhere, F.struct("chars", "source"))).alias("most"),
            F.flatten(F.collect_list("cut")).alias("cut"),
        )
        .checkpoint()
    )
    originals = judged.select(F.col("doc_id").alias("original"), F.col("chars").alias("original_chars"))
    alike = F.least("chars", "original_chars") >= COPY_SHARE * F.greatest("chars", "original_chars")
    is_copy = alike & (F.col("elsewhere") >= COPY_SHARE * F.col("chars"))
    maybe = judged.where((F.col("most.chars") >= ORIGINAL_SHARE * F.col("chars")) & (F.col("elsewhere") >= COPY_SHARE * F.col("chars")))
    copies = (
        maybe.select("doc_id", "chars", "elsewhere", F.col("most.source").alias("original"))
        .join(originals, "original")
        .where(is_copy)
        .select("doc_id", F.lit(True).alias("is_copy"))
    )
    return judged.join(copies, "doc_id", "left").select(
        "doc_id", "n_lines", "n_repeated", "n_near", F.coalesce("is_copy", F.lit(False)).alias("is_copy"), "cut"
    )


def summary(docs: DataFrame) -> DataFrame:
    """One row per different id: its lines with a word, how many repeat an earlier line, and how.

    `n_near` of the `n_repeated` lines equal no earlier line but for a few edits. `is_copy` marks
    near copies of an earlier document. Null ids are left out; null and empty texts have no
    lines; rows that repeat an id count together.
    """
    ids = docs.where("doc_id is not null").select("doc_id").distinct()
    zero = {"n_lines": 0, "n_repeated": 0, "n_near": 0, "is_copy": False}
    return ids.join(judged_documents(docs).drop("cut"), "doc_id", "left").fillna(zero)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, less lines that repeat an earlier one.

    Near copies of whole documents stay as they are: cut down to the few lines that differ they
    would be fragments, and comparing whole documents finds them better. Of rows that share an
    id each loses its own repeated lines only; equal rows stay equal.
    """
    cut = judged_documents(docs).where((F.size("cut") > 0) & ~F.col("is_copy")).select("doc_id", F.col("cut").alias("_cut"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_cut", F.xxhash64(F.xxhash64(line), i)))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(cut, "doc_id", "left").withColumn("text", text).select(*docs.columns)


def count_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return summary(documents(spark, folder))
