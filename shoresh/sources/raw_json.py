"""Raw JSON as it arrives: users as JSON lines, lexicon imports as whole documents.

Parsing runs inside the JVM on VARIANT values (see ``shoresh.functions.json``), one row or
one document at a time, so it partitions with the raw table. Fields take the value of the
key with exactly their name when it has the schema's JSON type, else NULL; unknown keys
are ignored and text is kept exactly, escapes decoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoresh.functions.json import (INTEGER_TYPES, field, is_array, is_object, json_type,
                                    long_field, accept_repeated_keys, object_elements, rejection, strict_json, string_field)
from shoresh.schemas import LETTER_COLUMNS, ROOT_COLUMNS

USER_KEYS = ("id", "name", "password", "role")
#: JSON white space, the only content of a blank line.
BLANK = r"^[ \t\n\r]*$"


def _blank(text: Column) -> Column:
    return text.rlike(BLANK)


def _parsed_lines(lines: DataFrame, text: str) -> DataFrame:
    accept_repeated_keys(lines.sparkSession)
    return lines.withColumn("_doc", strict_json(F.col(text))).withColumn("_blank", _blank(F.col(text)))


def classify_user_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Every raw line with ``_line_kind`` ('record', 'quarantine' or 'blank') and the user
    fields a record line yields, from one parse of each line."""
    parsed = _parsed_lines(lines, text)
    doc = F.col("_doc")
    kind = (F.when(F.col("_blank"), F.lit("blank"))
             .when(F.coalesce(is_object(doc), F.lit(False)), F.lit("record"))
             .otherwise(F.lit("quarantine")))
    return parsed.select(*lines.columns, kind.alias("_line_kind"), long_field(doc, "id").alias("id"),
                         *[string_field(doc, k).alias(k) for k in USER_KEYS[1:]])


def split_user_lines(classified: DataFrame, text: str = "line") -> tuple[DataFrame, DataFrame]:
    """Records and quarantine of ``classify_user_lines`` output."""
    raw = [c for c in classified.columns if c not in ("_line_kind", *USER_KEYS)]
    other = [c for c in raw if c != text]
    records = classified.where(F.col("_line_kind") == "record").select(*other, *USER_KEYS)
    quarantine = classified.where(F.col("_line_kind") == "quarantine").select(*raw, rejection(F.col(text)).alias("reason"))
    return records, quarantine


def user_line_reasons(lines: DataFrame, text: str = "line") -> DataFrame:
    """Every line that is not a clean user record, with the sorted reasons that apply."""
    # Keys and member types are computed once per line into columns, then only referenced.
    parsed = _parsed_lines(lines, text)
    doc = F.col("_doc")
    typed = parsed.select(*lines.columns, "_blank", is_object(doc).alias("_object"),
                          F.json_object_keys(F.col(text)).alias("_keys"),
                          *[json_type(field(doc, k)).alias(f"_type_{k}") for k in USER_KEYS])
    keys = F.col("_keys")
    expected = F.array(*[F.lit(k) for k in USER_KEYS])
    missing = F.exists(expected, lambda k: ~F.array_contains(keys, k))
    unknown = F.exists(keys, lambda k: ~F.array_contains(expected, k))

    def present(key: str) -> Column:
        return F.array_contains(keys, key)

    bad_id = present("id") & F.coalesce(~F.col("_type_id").isin(*INTEGER_TYPES), F.lit(True))
    bad_text = None
    for key in USER_KEYS[1:]:
        wrong = present(key) & F.coalesce(~F.col(f"_type_{key}").isin("STRING", "VOID"), F.lit(True))
        bad_text = wrong if bad_text is None else bad_text | wrong
    judged = F.array_compact(F.array(
        F.when(missing, F.lit("missing_key")),
        F.when(unknown, F.lit("unknown_key")),
        F.when(bad_id | bad_text, F.lit("wrong_type"))))
    reasons = (F.when(F.col("_blank"), F.array(F.lit("blank")))
                .when(~F.coalesce(F.col("_object"), F.lit(False)), F.array(F.lit("not_json")))
                .otherwise(F.array_sort(judged)))
    other = [c for c in lines.columns if c != text]
    judged_lines = typed.select(*other, reasons.alias("_reasons"))
    # Clean lines are dropped by exploding an empty list rather than by a filter: the
    # optimizer would push a filter below the projections and parse every line again.
    kept = F.when(F.size("_reasons") > 0, F.array("_reasons")).otherwise(F.array().cast("array<array<string>>"))
    return judged_lines.select(*other, F.explode(kept).alias("reasons"))


def parse_documents(files: DataFrame, fields: Sequence[str], body: str = "body",
                    keep: Sequence[str] = ("file_name",)) -> tuple[DataFrame, DataFrame]:
    """Records of whole JSON documents: an array gives its object elements, an object itself.

    A body that is not exactly one JSON array or object is quarantined whole, with a ``reason``.
    """
    accept_repeated_keys(files.sparkSession)
    parsed = files.withColumn("_doc", strict_json(F.col(body)))
    doc = F.col("_doc")
    accepted = F.coalesce(is_object(doc) | is_array(doc), F.lit(False))
    # A rejected document has no elements, so the explode alone drops it; a filter here
    # would be pushed below the parse and parse every document twice.
    records = (parsed.select(*keep, F.explode(object_elements(doc)).alias("_rec"))
               .select(*keep, *[string_field(F.col("_rec"), f).alias(f) for f in fields]))
    quarantine = parsed.where(~accepted).select(*files.columns, rejection(F.col(body)).alias("reason"))
    return records, quarantine


def document_shapes(files: DataFrame, body: str = "body") -> DataFrame:
    """Per file: 'array', 'object' or 'invalid', records yielded, records without their key.

    The key is ``letter`` for letters files and ``parent`` for roots files; a record lacks
    it when the field is absent, null or not a string.
    """
    doc = strict_json(F.col(body))
    records = object_elements(doc)

    def lacking(key: str) -> Column:
        return F.size(F.filter(records, lambda r: F.coalesce(json_type(field(r, key)) != "STRING", F.lit(True))))

    shape = F.when(is_array(doc), F.lit("array")).when(is_object(doc), F.lit("object")).otherwise(F.lit("invalid"))
    n_records = F.coalesce(F.size(records), F.lit(0))
    no_key = F.when(F.col("kind") == "letters", lacking("letter")).otherwise(lacking("parent"))
    return files.select("file_name", "kind", F.coalesce(shape, F.lit("invalid")).alias("shape"),
                        n_records.cast("bigint").alias("n_records"),
                        F.coalesce(no_key, F.lit(0)).cast("bigint").alias("n_no_parent"))


def parse_letters(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and quarantine of the letters import files."""
    return parse_documents(files.where(F.col("kind") == "letters"), LETTER_COLUMNS)


def parse_roots(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and quarantine of the roots import files."""
    return parse_documents(files.where(F.col("kind") == "roots"), ROOT_COLUMNS)


def read_documents(spark, path: str, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Read JSON document files (one array or object per file) under ``fields``.

    Each file is one text value, parsed strictly, so a JSON-lines file is quarantined
    instead of being cut to its first record.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))
    return parse_documents(files, fields)
