"""Strict JSON parsing into Spark VARIANT values, and typed field access.

``try_parse_json`` stops after the first value, so ``{"a": 1} {"b": 2}`` would pass as one
object. ``strict_json`` also parses the text inside an array and inside an object and
demands exactly one element and one key. A text with anything after its first value fails
at least one of the two wrappers, because the next non-blank character cannot both close
the array and close the object.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Type names that ``schema_of_variant`` gives for JSON integers that fit a bigint.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

#: From this many bytes on, valid JSON may exceed what the parser takes (a string of 20 million
#: characters, a document of 128 MB), so a failure doesn't show that the text is no JSON.
LARGEST_SURE = 20_000_000


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key in this session; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_json(text: Column) -> Column:
    """The VARIANT of ``text`` when it holds exactly one JSON value that the parser can take, else NULL."""
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object_text = F.concat(F.lit('{"v":'), text, F.lit("}"))
    elements = in_array.try_cast("array<variant>")
    single = ((F.size(elements) == 1)
              & F.try_parse_json(in_object_text).isNotNull()
              & (F.size(F.json_object_keys(in_object_text)) == 1))
    return F.when(single, F.element_at(elements, 1))


def rejection(text: Column) -> Column:
    """Why a text without a ``strict_json`` value is set aside: 'not_json', or 'too_large' to be judged."""
    return F.when(F.octet_length(text) >= LARGEST_SURE, F.lit("too_large")).otherwise(F.lit("not_json"))


def json_type(value: Column) -> Column:
    """``schema_of_variant`` of a VARIANT: 'STRING', 'BIGINT', 'VOID' (JSON null), 'OBJECT<...>'..."""
    return F.schema_of_variant(value)


def field(value: Column, key: str) -> Column:
    """The member ``key`` of a JSON object VARIANT as a VARIANT; SQL NULL when absent."""
    return F.variant_get(value, "$['" + key.replace("'", "\\'") + "']", "variant")


def string_field(value: Column, key: str) -> Column:
    """A member that is a JSON string; NULL when absent, null or of another JSON type."""
    member = field(value, key)
    return F.when(json_type(member) == "STRING", member.cast("string"))


def long_field(value: Column, key: str) -> Column:
    """A member that is a JSON integer fitting a bigint; NULL otherwise (``"12"`` included)."""
    member = field(value, key)
    return F.when(json_type(member).isin(*INTEGER_TYPES), member.cast("bigint"))


def is_object(value: Column) -> Column:
    """True for a JSON object VARIANT."""
    return json_type(value).startswith("OBJECT")


def is_array(value: Column) -> Column:
    """True for a JSON array VARIANT."""
    return json_type(value).startswith("ARRAY")


def object_elements(value: Column) -> Column:
    """Records of a document: the object itself, or the array's object elements."""
    elements = F.filter(value.try_cast("array<variant>"), lambda e: is_object(e))
    return (F.when(is_object(value), F.array(value))
             .when(is_array(value), elements)
             .otherwise(F.array().cast("array<variant>")))
