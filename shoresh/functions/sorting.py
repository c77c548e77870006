"""Sort columns and directions chosen at run time, validated before any plan is built."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted directions, compared without regard to ASCII letter case.
DIRECTIONS = {"ASC": True, "DESC": False, "DSC": False}
#: Spelling of the count column that page links send.
COLUMN_ALIASES = {"root count": "root_count"}


def _ascii_upper(text: str) -> str | None:
    return text.upper() if text.isascii() else None


def resolve_sort(column: str | None, direction: str | None, allowed: Sequence[str],
                 default: str) -> tuple[str, bool]:
    """Return ``(column, ascending)`` or raise ``ValueError`` for an unknown column or direction."""
    name = default if column is None else COLUMN_ALIASES.get(column, column)
    if name not in allowed:
        raise ValueError(f"unknown sort column {column!r}; expected one of {list(allowed)}")
    key = "ASC" if direction is None else _ascii_upper(direction)
    if key not in DIRECTIONS:
        raise ValueError(f"unknown sort direction {direction!r}; expected ASC, DESC or DSC")
    return name, DIRECTIONS[key]


def order_by(column: str, ascending: bool, tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Binary (code point) order; NULLs first ascending and last descending; ties ascending."""
    first = F.col(column).asc_nulls_first() if ascending else F.col(column).desc_nulls_last()
    return [first] + [F.col(c).asc_nulls_first() for c in tie_breakers if c != column]


def direction_expr(raw: Column) -> Column:
    """Column version of the direction rule: 'ASC' or 'DESC', NULL for a NULL input's
    default ('ASC'), and NULL when the text is not an accepted direction."""
    upper = F.upper(raw)
    ascii_only = raw.rlike("^[A-Za-z]*$")
    return (F.when(raw.isNull(), F.lit("ASC"))
             .when(ascii_only & (upper == "ASC"), F.lit("ASC"))
             .when(ascii_only & upper.isin("DESC", "DSC"), F.lit("DESC")))


def column_expr(raw: Column, allowed: Sequence[str], default: str) -> Column:
    """Column version of the sort-column rule: exact names, one alias, NULL means default."""
    name = F.when(raw.isNull(), F.lit(default)).otherwise(raw)
    for alias, target in COLUMN_ALIASES.items():
        name = F.when(name == alias, F.lit(target)).otherwise(name)
    return F.when(name.isin(*allowed), name)
