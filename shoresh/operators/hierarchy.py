"""The letters-and-roots tree as an adjacency list: child counts, browsing, classification.

Counts always come from the whole roots table, never from a selection, so a root outside
the browsed prefix still counts under its parent. Counting is a ``groupBy`` with partial
aggregation, so a parent with a third of all children costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoresh.functions.sorting import order_by, resolve_sort
from shoresh.functions.text import node_kind
from shoresh.schemas import COUNT, LETTER_COLUMNS, ROOT_COLUMNS

_CHILD_OF = "_child_of"


def child_counts(roots: DataFrame, parent: str = "parent") -> DataFrame:
    """Rows per parent value, NULL as one group, duplicates counted; childless nodes absent."""
    return roots.groupBy(parent).agg(F.count(F.lit(1)).alias(COUNT))


def with_child_counts(nodes: DataFrame, roots: DataFrame, key: str = "root",
                      parent: str = "parent", few_nodes: bool = False) -> DataFrame:
    """Attach to every row of ``nodes`` the number of ``roots`` rows whose parent equals its key.

    A left join keeps the row count of ``nodes``; only the count is zero-filled, so NULL
    text stays NULL. Catalyst copies a filter on the key into the count side, so browsing a
    prefix counts only parents with that prefix. ``few_nodes`` says that ``nodes`` is small
    (the letters, one node's children): roots are then first semi-joined to its keys, which
    Spark broadcasts when its size allows, so only rows that can match are shuffled.
    """
    if few_nodes:
        keys = nodes.select(F.col(key).alias(_CHILD_OF)).where(F.col(_CHILD_OF).isNotNull()).distinct()
        roots = roots.join(keys, F.col(parent) == F.col(_CHILD_OF), "left_semi")
    counts = child_counts(roots, parent).withColumnRenamed(parent, _CHILD_OF)
    joined = nodes.join(counts, F.col(key) == F.col(_CHILD_OF), "left").drop(_CHILD_OF)
    return joined.withColumn(COUNT, F.coalesce(F.col(COUNT), F.lit(0).cast("bigint")))


def select_roots(roots: DataFrame, prefix: str | None = "א", parent: str | None = "") -> DataFrame:
    """A non-empty ``parent`` selects its direct children; otherwise roots starting with ``prefix``."""
    if parent:
        return roots.where(F.col("parent") == F.lit(parent))
    return roots.where(F.col("root").startswith(F.lit(prefix if prefix is not None else "א")))


def browse_roots(roots: DataFrame, prefix: str | None = "א", parent: str | None = "",
                 column: str | None = "root", direction: str | None = "ASC") -> DataFrame:
    """Selected roots with their own child counts, sorted; ties by root ascending."""
    name, ascending = resolve_sort(column, direction, ROOT_COLUMNS + [COUNT], "root")
    selected = select_roots(roots, prefix, parent)
    return with_child_counts(selected, roots, few_nodes=bool(parent)).orderBy(*order_by(name, ascending, ["root"]))


def list_roots(roots: DataFrame, column: str | None = "root", direction: str | None = "ASC") -> DataFrame:
    """Every roots row with its child count, sorted on a run-time column; ties by root."""
    name, ascending = resolve_sort(column, direction, ROOT_COLUMNS + [COUNT], "root")
    return with_child_counts(roots, roots).orderBy(*order_by(name, ascending, ["root"]))


def list_letters(letters: DataFrame, roots: DataFrame, column: str | None = "letter",
                 direction: str | None = "ASC") -> DataFrame:
    """Every letters row with its count of direct child roots, sorted; ties by letter."""
    name, ascending = resolve_sort(column, direction, LETTER_COLUMNS + [COUNT], "letter")
    counted = with_child_counts(letters.select(*LETTER_COLUMNS), roots, key="letter", few_nodes=True)
    return counted.orderBy(*order_by(name, ascending, ["letter"]))


def counts_by_prefix(roots: DataFrame, prefix: str = "א") -> DataFrame:
    """Children per parent among roots whose own spelling starts with ``prefix``.

    The filter is on ``root`` and runs before grouping, so a kept child spelled outside its
    parent's prefix still counts under that parent.
    """
    return child_counts(roots.where(F.col("root").startswith(F.lit(prefix))))


def classify_nodes(roots: DataFrame) -> DataFrame:
    """Kind of each row's parent (by code points) and whether the root has no children."""
    counted = with_child_counts(roots.select("root", "parent"), roots)
    return counted.select(
        "root", "parent",
        node_kind(F.col("parent")).alias("parent_kind"),
        COUNT,
        (F.col(COUNT) == 0).alias("is_leaf"),
    )


def root_records(roots: DataFrame) -> DataFrame:
    """Roots shaped as records: renamed fields plus the child count."""
    counted = with_child_counts(roots.select(*ROOT_COLUMNS), roots)
    return counted.select(
        F.col("root").alias("root_name"), "parent", "action",
        F.col("object").alias("obj"), F.col("abstract").alias("abstr"), "definition", COUNT,
    )


def prefixes(roots: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One row per (roots row, prefix of its key), the empty prefix and the key included.

    Keys are short, so this multiplies rows by about the mean key length; it turns
    "starts with" into an equi-join on ``prefix``.
    """
    key = F.col("root")
    exploded = F.transform(F.sequence(F.lit(0), F.length(key)), lambda n: F.substring(key, 1, n))
    return roots.where(key.isNotNull()).select(F.explode(exploded).alias("prefix"), *extra)


def prefix_stats(roots: DataFrame) -> DataFrame:
    """Per prefix, from one explode: rows a browse lists and distinct parents among them.

    Counting per (prefix, parent) first keeps both figures exact and both aggregations
    partial, whatever the size of a prefix's group.
    """
    pairs = prefixes(roots, ["parent"]).groupBy("prefix", "parent").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("prefix").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_parents"))


def letter_pages(letters: DataFrame, roots: DataFrame) -> DataFrame:
    """Per distinct letter: roots its page lists (key prefix) and roots hung directly under it."""
    keys = letters.select("letter").distinct()
    page = (prefixes(roots).join(keys, F.col("prefix") == F.col("letter"), "left_semi")
            .groupBy("prefix").agg(F.count(F.lit(1)).alias("page_rows")))
    counted = with_child_counts(keys, roots, key="letter", few_nodes=True)
    joined = counted.join(page, F.col("letter") == F.col("prefix"), "left").drop("prefix")
    return joined.select("letter", F.coalesce("page_rows", F.lit(0).cast("bigint")).alias("page_rows"), COUNT)


def sorted_top(roots: DataFrame, column: str | None = "root", direction: str | None = "ASC",
               k: int = 100) -> DataFrame:
    """The first ``k`` rows under a run-time order, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition, so no task sorts the whole table.
    """
    from pyspark.sql import Window

    name, ascending = resolve_sort(column, direction, ROOT_COLUMNS + [COUNT], "root")
    order = order_by(name, ascending, ROOT_COLUMNS)
    top = with_child_counts(roots.select(*ROOT_COLUMNS), roots).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *ROOT_COLUMNS, COUNT)


def distinct_sorted(df: DataFrame, key: str) -> DataFrame:
    """Whole-row distinct (NULLs equal), ordered by key then the other columns, NULLs first."""
    return df.distinct().orderBy(*order_by(key, True, df.columns))
