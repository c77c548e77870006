"""The lexicon page log: validate its sort parameters and replay it in batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoresh.functions.sorting import column_expr, direction_expr
from shoresh.operators.hierarchy import child_counts, prefix_stats
from shoresh.operators.topk import top_k_per_group
from shoresh.schemas import COUNT, LETTER_COLUMNS, ROOT_COLUMNS

#: Page routes; only the two list pages take sort parameters.
LETTERS_ALL, LETTER_READ, ROOTS_VIEW, ROOT_READ, ROOT_COUNTS = (
    "letters_all", "letter_read", "roots_view", "root_read", "root_counts")
UNSORTED_ROUTES = (LETTER_READ, ROOT_READ, ROOT_COUNTS)
#: The prefix a roots page shows when none is given.
DEFAULT_PREFIX = "א"


def validate_sort(requests: DataFrame) -> DataFrame:
    """Add ``valid``, ``sort_by`` and ``direction`` to every request."""
    route = F.col("route")
    letters_col = column_expr(F.col("sort_column"), LETTER_COLUMNS + [COUNT], "letter")
    roots_col = column_expr(F.col("sort_column"), ROOT_COLUMNS + [COUNT], "root")
    chosen = F.when(route == LETTERS_ALL, letters_col).when(route == ROOTS_VIEW, roots_col)
    direction = direction_expr(F.col("sort_order"))
    sortable = route.isin(LETTERS_ALL, ROOTS_VIEW)
    valid = (F.when(route.isin(*UNSORTED_ROUTES), F.lit(True))
              .when(sortable, chosen.isNotNull() & direction.isNotNull())
              .otherwise(F.lit(False)))
    return (requests.withColumn("valid", valid)
            .withColumn("sort_by", F.when(sortable & valid, chosen))
            .withColumn("direction", F.when(sortable & valid, direction)))


def page_answers(letters: DataFrame, roots: DataFrame) -> DataFrame:
    """Every key a page can ask about, as (kind, key, value), in one table.

    Serving the log then needs a single join of the (large) log to this table instead of
    one join per route. Kinds: 'prefix' rows listed by a prefix browse, 'parent' direct
    children, 'root_counts' distinct parents under a prefix, 'letter' and 'root' rows
    holding a key.
    """
    def kind(df: DataFrame, name: str, key: str, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("kind"), F.col(key).alias("key"),
                         F.col(value).cast("bigint").alias("value"))

    letter_rows = letters.groupBy("letter").agg(F.count(F.lit(1)).alias("n"))
    root_rows = roots.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    per_prefix = prefix_stats(roots).select(F.explode(F.array(
        F.struct(F.lit("prefix").alias("kind"), F.col("prefix").alias("key"), F.col("n_rows").alias("value")),
        F.struct(F.lit("root_counts").alias("kind"), F.col("prefix").alias("key"),
                 F.col("n_parents").alias("value")))).alias("a")).select("a.*")
    return (per_prefix.select("kind", "key", F.col("value").cast("bigint"))
            .unionByName(kind(child_counts(roots), "parent", "parent", COUNT))
            .unionByName(kind(letter_rows, "letter", "letter", "n"))
            .unionByName(kind(root_rows, "root", "root", "n"))
            .where(F.col("key").isNotNull()))


def asked_pages(requests: DataFrame) -> DataFrame:
    """Every request with ``valid`` and the ``_kind`` and ``_key`` of the answer it asks for (see ``page_answers``)."""
    checked = validate_sort(requests)
    route, target, parent = F.col("route"), F.col("target"), F.col("parent")
    by_parent = (route == ROOTS_VIEW) & parent.isNotNull() & (parent != "")
    prefix = F.coalesce(target, F.lit(DEFAULT_PREFIX))
    ask_kind = (F.when(route == LETTER_READ, F.lit("letter"))
                 .when(route == ROOT_READ, F.lit("root"))
                 .when(by_parent, F.lit("parent"))
                 .when(route == ROOTS_VIEW, F.lit("prefix"))
                 .when(route == ROOT_COUNTS, F.lit("root_counts")))
    ask_key = (F.when(route.isin(LETTER_READ, ROOT_READ), target)
                .when(by_parent, parent)
                .when(route.isin(ROOTS_VIEW, ROOT_COUNTS), prefix))
    return checked.withColumns({"_kind": ask_kind, "_key": ask_key})


def page_figures(value: Column, letters: DataFrame) -> list[Column]:
    """``served``, ``n_rows`` and ``found`` of an asked page whose answer is ``value``, NULL for none."""
    route, value = F.col("route"), F.coalesce(value, F.lit(0).cast("bigint"))
    n_letters = letters.select(F.count(F.lit(1))).scalar()
    n_rows = (F.when(~F.col("valid"), F.lit(None).cast("bigint"))
               .when(route == LETTERS_ALL, n_letters)
               .when(route.isin(LETTER_READ, ROOT_READ), F.lit(1).cast("bigint"))
               .when(route.isin(ROOTS_VIEW, ROOT_COUNTS), value))
    found = (F.when(route == LETTER_READ, value >= 1)
              .when(route == ROOT_READ, value == 1))
    return [F.col("valid").alias("served"), n_rows.alias("n_rows"), found.alias("found")]


def serve_log(requests: DataFrame, letters: DataFrame, roots: DataFrame) -> DataFrame:
    """For every request: served (valid sort), page rows and, for lookups, whether it hits."""
    asks = asked_pages(requests).select("request_id", "route", "valid", "_kind", "_key")
    answers = page_answers(letters, roots)
    joined = asks.join(answers, (F.col("_kind") == F.col("kind")) & (F.col("_key") == F.col("key")), "left")
    return joined.select("request_id", "route", *page_figures(F.col("value"), letters))


def popular_targets(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested targets per route, ranked by count then target."""
    counts = (requests.where(F.col("target").isNotNull())
              .groupBy("route", "target").agg(F.count(F.lit(1)).alias("n_requests")))
    ranked = top_k_per_group(counts, ["route"], [F.col("n_requests").desc(), F.col("target").asc()],
                             k, bucket_by=["target"])
    return ranked.select("route", "rank", "target", "n_requests")
