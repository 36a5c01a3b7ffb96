"""Column functions that read purchase fields out of message JSON.

Two parsers serve different needs. The typed parse (`from_json` with the declared
schema) is the fast path every enrichment takes: numbers in text fields keep their
literal text, a field that cannot be converted is null while its siblings survive,
and anything that is not an object gives ten nulls. The schemaless parse (Variant)
answers questions about the JSON itself: whether it is an object, which keys it
has, and what type each value was sent as.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import decode_utf8
from tillroll.schema import PURCHASE_SCHEMA


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_whole(text: Column, kind: str) -> Column:
    """The text as a JSON value of type `kind`; null unless all of it is one valid value.

    Spark's parser stops behind the first value. Inside an object that has one more key, text
    behind the value breaks the object or hides that key.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"end":true}'))
    parsed = F.from_json(wrapped, f"value {kind}, end boolean", STRICT)
    return F.get(F.filter(F.array(parsed), lambda p: p["end"]), F.lit(0))["value"]


def parse_purchase(text: Column) -> Column:
    """Struct of the ten declared fields; all null when the text is not an object.

    Only standard JSON counts: no single quotes, no NaN or Infinity, nothing behind the object.
    """
    return parse_whole(text, PURCHASE_SCHEMA.simpleString())


def exact_text(text: Column, parsed: Column, name: str) -> Column:
    """A parsed text field with a number as the message writes it.

    The typed parse renders numbers with a fraction or an exponent anew (150.10 as 150.1). Their
    text is looked up behind the key, which objects within the message may have too: the one
    with the parsed value counts.
    """
    sent = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(sent, lambda number: number.try_cast("double") == parsed.try_cast("double"))
    return F.when(parsed.rlike(r"^-?[0-9]+[.E][0-9.E+-]*\z"), F.coalesce(F.get(same, F.lit(0)), parsed)).otherwise(parsed)


def parse_variant(text: Column) -> Column:
    """The text as a Variant, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def variant_type(v: Column) -> Column:
    """Type name of a Variant value: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE,
    BOOLEAN or VOID (JSON null); null when the value is absent."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_number_type(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "DECIMAL", "DOUBLE")


def field(v: Column, name: str) -> Column:
    """Top-level key of a Variant object, as a Variant; null when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(text: Column) -> Column:
    """Whether the text is one JSON object, with nothing but white space around it."""
    return F.coalesce(parse_whole(text, "struct<purchase_id:string>").isNotNull(), F.lit(False))


def malformed_reason(value: Column, text: Column) -> Column:
    """Why a message cannot yield a purchase record, or null when it is an object."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("invalid_utf8"))
        .when(is_object(text), None)
        .when((parse_whole(text, "string").isNotNull()) | (F.trim(text) == "null"), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def with_message_json(messages):
    """Adds json_text, the Variant `json` and the malformed `reason` to messages."""
    text = decode_utf8(F.col("value"))
    return (
        messages.withColumn("json_text", text)
        .withColumn("json", parse_variant(F.col("json_text")))
        .withColumn("reason", malformed_reason(F.col("value"), F.col("json_text")))
    )


def number_text_is_integer(literal: Column) -> Column:
    """True when a JSON number's literal text has no fraction or exponent."""
    return literal.rlike(r"^-?[0-9]+$")


def raw_field(v: Column, literal: Column, default: str = "no_id") -> Column:
    """A key's value read without a schema: a JSON string's content, a JSON number's
    literal text, and `default` in every other case (absent, null, other types,
    or a message that is not an object)."""
    t = variant_type(v)
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(is_number_type(t), literal)
        .otherwise(F.lit(default))
    )
