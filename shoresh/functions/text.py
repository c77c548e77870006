"""Exact text tests. Spark strings compare as UTF-8 bytes, which is code point order, and
``length`` counts code points, so none of these normalise, trim or fold case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_points(text: Column) -> Column:
    """Length in Unicode code points (a letter with a combining point counts 2)."""
    return F.length(text)


def node_kind(parent: Column) -> Column:
    """'letter' for a one-code-point parent, 'root' otherwise (empty included), NULL for NULL."""
    return F.when(parent.isNull(), F.lit(None).cast("string")) \
            .when(code_points(parent) == 1, F.lit("letter")) \
            .otherwise(F.lit("root"))
