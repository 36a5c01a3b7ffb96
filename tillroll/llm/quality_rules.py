"""Quality rules: a table of thresholds compiled into one Spark projection.

Everything is built-in expressions; no user functions run.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, let, words


class Rule(NamedTuple):
    """A document passes while `low <= measure <= high`; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2.5, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("exclamations_per_word", None, 0.3),
    Rule("capitals_ratio", None, 0.4),
    Rule("stop_word_ratio", 0.03, None),
    Rule("duplicate_line_ratio", None, 0.5),
)

#: Frequent function words of English, French, Spanish and German, in lower case.
STOP_WORDS = (
    "the of and to a in is that it for with as was on by are be this "
    "le la les de des du et un une en que qui pour par sur au avec dans "
    "el los las y se del al su con para es por "
    "der die das und den von zu mit ist nicht ein eine auf für im dem sich auch"
).split()


def _windows(w: Column) -> Column:
    """A hash of the three words that start at each position but the last two."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) >= 3, hashes).otherwise(F.array().cast("array<bigint>"))


def _covered(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(a: Column) -> Column:
        def twice(x: Column, k: Column) -> Column:
            beside = [F.coalesce(F.get(a, k + step)["h"] == x["h"], F.lit(False)) for step in (-1, 1)]
            return beside[0] | beside[1]

        return F.transform(F.filter(a, twice), lambda x: x["i"])

    def covered(s: Column) -> Column:
        return F.size(F.array_distinct(F.concat(s, F.transform(s, lambda i: i + 1), F.transform(s, lambda i: i + 2))))

    return let(let(ordered, starts), covered)


def _occurrences(characters: str) -> Column:
    """How many characters of a set the text has."""
    return F.length(F.regexp_replace("text", f"[^{characters}]+", ""))


def measured(docs: DataFrame, *carried: str) -> DataFrame:
    """Counts and ratios of each text, one row per input row; null text counts as empty.

    Ratios of a text without words or lines are 0. `carried` columns pass through.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", *carried, text.alias("text"), words(F.col("text")).alias("words"))
    hashed = split.select(
        "doc_id",
        *carried,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _occurrences("#*$%&|<>").cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different"))).alias("lines"),
        _windows(F.col("words")).alias("windows"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).alias("stop_words"),
        _occurrences("!").alias("exclamations"),
        _occurrences("A-ZÀ-ÖØ-Þ").alias("capitals"),
    )
    repeated = F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(_covered(F.col("windows")))
    counted = hashed.withColumn("n_repeat_words", repeated.cast("long"))

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))

    n = F.col("n_words")
    return counted.select(
        "doc_id",
        *carried,
        "n_words",
        "word_chars",
        "n_symbols",
        (F.col("lines.n") - F.col("lines.different")).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ratio(F.col("word_chars"), n).alias("mean_word_chars"),
        ratio(F.col("n_symbols"), n).alias("symbols_per_word"),
        ratio(F.col("exclamations"), n).alias("exclamations_per_word"),
        ratio(F.col("capitals"), F.col("word_chars")).alias("capitals_ratio"),
        ratio(F.col("stop_words"), n).alias("stop_word_ratio"),
        ratio(F.col("lines.n") - F.col("lines.different"), F.col("lines.n")).alias("duplicate_line_ratio"),
    )


def compiled(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression that holds where every rule does."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict = verdict & (F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            verdict = verdict & (F.col(rule.measure) <= rule.high)
    return verdict


def judge(docs: DataFrame, *carried: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of each document, `base_failed` and `kept`.

    Texts under 50 words, or with over half their words in repeated three-word windows,
    fail before any rule: null, empty and very short texts are therefore never kept. Rows
    that repeat a document are judged each by itself.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured(docs, *carried).withColumn("base_failed", failed).withColumn("kept", ~failed & compiled(rules))


def accepted(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns, without a join."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    # a generated column, as Spark would repeat the measures in a filter put below the projection
    judged = judge(rows, "_row").select("_row", F.explode_outer(F.array("kept")).alias("kept"))
    return judged.where("kept").select("_row.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    return judge(documents(spark, folder))
