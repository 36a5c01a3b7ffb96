"""Column functions on message bytes and label text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def decode_utf8(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD, nothing else changes."""
    return F.make_valid_utf8(value.cast("string"))


def normalize_label(label: Column) -> Column:
    """Word-wise title case with outer spaces trimmed.

    A word's first letter keeps its accents and dots; tabs, punctuation and inner spaces are
    kept where they are.
    """
    return F.trim(F.initcap(label))


def parse_price(text: Column) -> Column:
    """Exact numeric value of price text as a double; anything non-numeric is null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def price_parts(text: Column) -> tuple[Column, Column]:
    """Price text as two exact decimals, before and after the point; non-numeric text gives nulls.

    They hold 26 digits before and 27 after the point, more than one decimal could beside a quantity.
    """
    trimmed = F.trim(text)
    plain = F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed)
    sign = F.when(plain.startswith("-"), "-").otherwise("")
    decimals = F.when(plain.contains("."), F.substring_index(plain, ".", -1)).when(plain.isNotNull(), "0")
    fraction = F.concat(sign, F.lit("0."), F.substring(decimals, 1, 27))
    return F.substring_index(plain, ".", 1).try_cast("decimal(26,0)"), fraction.try_cast("decimal(27,27)")
