"""The lexicon as a graph, followed to any depth with one join per level.

Edges are the distinct (root, parent) pairs with a non-NULL parent: a key with two
parents has two edges. Every traversal is a loop of DataFrame joins, one level per pass,
that ends when a level adds nothing; the number of passes is the longest chain, not the
table size. Each level is checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor's work be re-read instead of recomputed from the start;
the nodes reached so far are the union of those checkpointed levels. The edges are a
checkpoint too, split evenly: a small frontier is broadcast to them, and a large one meets
them in a shuffle that adaptive execution splits if one parent holds many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoresh.session import checkpoint_dir


def edges(roots: DataFrame) -> DataFrame:
    """Distinct (root, parent) pairs with a non-NULL parent."""
    return (roots.where(F.col("parent").isNotNull() & F.col("root").isNotNull())
            .select("root", "parent").distinct())


def _keep(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def depths(roots: DataFrame, letters: DataFrame) -> DataFrame:
    """Per distinct root: edges on the shortest chain up to a letter, and that letter.

    Breadth-first from the letters downward: level d holds the nodes first reached with d
    edges, each with the smallest letter among the shortest chains. A node's shortest
    chains all pass through parents of level d - 1, so taking the minimum of their letters
    is exact. Nodes never reached (orphans, NULL parents, cycles) get NULL.
    """
    reached = _breadth_first(_keep(edges(roots)), letters)
    nodes = roots.where(F.col("root").isNotNull()).select("root").distinct()
    if reached is None:
        return nodes.select("root", F.lit(None).cast("int").alias("depth"),
                            F.lit(None).cast("string").alias("top_letter"))
    out = nodes.join(reached, F.col("root") == F.col("node"), "left")
    return out.select("root", F.col("depth").cast("int"), F.col("top").alias("top_letter"))


def _breadth_first(e: DataFrame, letters: DataFrame) -> DataFrame | None:
    letter_keys = letters.where(F.col("letter").isNotNull()).select(F.col("letter").alias("node"),
                                                                    F.col("letter").alias("top")).distinct()
    frontier = letter_keys
    reached = None
    level = 0
    while True:
        level += 1
        step = (e.join(frontier, F.col("parent") == F.col("node"))
                .groupBy("root").agg(F.min("top").alias("top"))
                .select(F.col("root").alias("node"), "top"))
        if reached is not None:
            step = step.join(reached.select("node"), "node", "left_anti")
        step = _keep(step.withColumn("depth", F.lit(level)))
        if step.isEmpty():
            break
        reached = step if reached is None else reached.unionByName(step)
        frontier = step.select("node", "top")
    return reached


def upstream_of_cycles(e: DataFrame) -> DataFrame:
    """Nodes from which a downward chain reaches a cycle, cycle nodes included.

    Leaves are peeled off level by level: a node stays while one of its children stays. In
    a graph without cycles nothing stays; what remains at the fixed point is the answer.
    """
    remaining = _keep(e.select(F.col("parent").alias("node")).distinct())
    size = remaining.count()
    level = 0
    while size:
        level += 1
        kept = (e.join(remaining.select(F.col("node").alias("root")), "root", "left_semi")
                .join(remaining.select(F.col("node").alias("parent")), "parent", "left_semi")
                .select(F.col("parent").alias("node")).distinct())
        kept = _keep(kept)
        kept_size = kept.count()
        if kept_size == size:
            break
        remaining, size = kept, kept_size
    return remaining


def on_or_between_cycles(e: DataFrame) -> DataFrame:
    """Nodes both upstream and downstream of a cycle: every node on a cycle, and the few
    between two cycles. Only these can ever repeat on a path.

    Within the nodes that can reach a cycle, sources are peeled off level by level: a node
    stays while one of its parents stays. Without cycles the first set is empty and this
    costs one pass.
    """
    upstream = upstream_of_cycles(e)
    remaining = upstream
    size = remaining.count()
    if not size:
        return remaining
    inside = _keep(e.join(upstream.select(F.col("node").alias("root")), "root", "left_semi")
                   .join(upstream.select(F.col("node").alias("parent")), "parent", "left_semi"))
    level = 0
    while size:
        level += 1
        kept = (inside.join(remaining.select(F.col("node").alias("parent")), "parent", "left_semi")
                .join(remaining.select(F.col("node").alias("root")), "root", "left_semi")
                .select(F.col("root").alias("node")).distinct())
        kept = _keep(kept)
        kept_size = kept.count()
        if kept_size == size:
            break
        remaining, size = kept, kept_size
    return remaining


def simple_paths(roots: DataFrame) -> DataFrame:
    """Every distinct (top, bottom, length) of a simple downward path: no node twice on it.

    Paths grow one parent at a time at the top. A node can repeat on a path only if it
    lies on a cycle, so a path remembers just its nodes from ``on_or_between_cycles``
    (``_cyclic``); other paths with the same top, bottom, length and remembered nodes are
    the same row. Rows are therefore bounded by (ancestor, descendant) pairs times chain
    lengths, however many routes shared children offer, and results stay exact with cycles.
    A root that is its own parent adds no path.
    """
    e = _keep(edges(roots).where(F.col("root") != F.col("parent")))
    looped = on_or_between_cycles(e).withColumn("_in_loop", F.lit(True))

    def mark(df: DataFrame, column: str, flag: str) -> DataFrame:
        marks = looped.select(F.col("node").alias(f"_{flag}_node"), F.col("_in_loop").alias(flag))
        return (df.join(marks, F.col(column) == F.col(f"_{flag}_node"), "left").drop(f"_{flag}_node")
                .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))

    start = mark(mark(e, "parent", "_top_loop"), "root", "_bottom_loop")
    empty = F.array().cast("array<string>")
    first = start.select(
        F.col("parent").alias("top"), F.col("root").alias("bottom"), F.lit(1).alias("length"),
        F.concat(F.when(F.col("_top_loop"), F.array("parent")).otherwise(empty),
                 F.when(F.col("_bottom_loop"), F.array("root")).otherwise(empty)).alias("_cyclic"))
    frontier = _keep(first.distinct())
    found = frontier.select("top", "bottom", "length")
    level = 1
    while True:
        level += 1
        step = mark(frontier.join(e, F.col("top") == F.col("root")), "parent", "_new_loop")
        grown = (step.where(~(F.col("_new_loop") & F.array_contains("_cyclic", F.col("parent"))))
                 .select(F.col("parent").alias("top"), "bottom", F.lit(level).alias("length"),
                         F.when(F.col("_new_loop"), F.concat(F.array("parent"), "_cyclic"))
                          .otherwise(F.col("_cyclic")).alias("_cyclic"))
                 .distinct())
        frontier = _keep(grown)
        if frontier.isEmpty():
            break
        found = found.unionByName(frontier.select("top", "bottom", "length"))
    return found


def subtree_sizes(roots: DataFrame, letters: DataFrame) -> DataFrame:
    """Per letter and root: distinct children, distinct descendants, and height."""
    paths = simple_paths(roots)
    reach = (paths.select("top", "bottom").distinct()
             .groupBy("top").agg(F.count(F.lit(1)).alias("n_descendants")))
    height = paths.groupBy("top").agg(F.max("length").alias("height"))
    children = (edges(roots).groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
                .withColumnRenamed("parent", "top"))
    letter_nodes = letters.where(F.col("letter").isNotNull()).select(F.col("letter").alias("node"),
                                                                     F.lit(0).alias("_rank"))
    root_nodes = roots.where(F.col("root").isNotNull()).select(F.col("root").alias("node"), F.lit(1).alias("_rank"))
    nodes = (letter_nodes.unionByName(root_nodes).groupBy("node").agg(F.min("_rank").alias("_rank"))
             .select("node", F.when(F.col("_rank") == 0, "letter").otherwise("root").alias("kind")))
    stats = (children.join(reach, "top", "full").join(height, "top", "full"))
    out = nodes.join(stats, F.col("node") == F.col("top"), "left")
    zero = F.lit(0).cast("bigint")
    return out.select("node", "kind", F.coalesce("n_children", zero).alias("n_children"),
                      F.coalesce("n_descendants", zero).alias("n_descendants"),
                      F.coalesce("height", F.lit(0)).cast("int").alias("height"))


def unreachable(roots: DataFrame, letters: DataFrame, reached: DataFrame | None = None) -> DataFrame:
    """Roots with no chain to a letter, the dead ends their chains stop at, and why.

    ``reached`` may pass a ``depths`` result. The upward closure runs only from the
    unreachable roots; a dead end is a node without an outgoing edge that is no letter.
    """
    if reached is None:
        reached = depths(roots, letters)
    lost = _keep(reached.where(F.col("depth").isNull()).select(F.col("root").alias("start")))
    seen = _climb(_keep(edges(roots)), lost)
    has_exit = edges(roots).select(F.col("root").alias("node")).distinct().withColumn("_exit", F.lit(True))
    letter_keys = letters.select(F.col("letter").alias("node")).distinct().withColumn("_letter", F.lit(True))
    ends = (seen.join(has_exit, "node", "left").join(letter_keys, "node", "left")
            .where(F.col("_exit").isNull() & F.col("_letter").isNull())
            .groupBy("start").agg(F.array_sort(F.collect_set("node")).alias("dead_ends")))
    out = lost.join(ends, "start", "left").select(
        F.col("start").alias("root"),
        F.coalesce("dead_ends", F.array().cast("array<string>")).alias("dead_ends"))
    return out.select("root", F.when(F.size("dead_ends") > 0, "broken").otherwise("cycle").alias("reason"),
                      "dead_ends")


def _climb(e: DataFrame, lost: DataFrame) -> DataFrame:
    """Every node reachable upward from each start, the start included."""
    seen = _keep(lost.select("start", F.col("start").alias("node")))
    frontier = seen
    level = 0
    while True:
        level += 1
        step = (frontier.join(e, F.col("node") == F.col("root"))
                .select("start", F.col("parent").alias("node")).distinct()
                .join(seen, ["start", "node"], "left_anti"))
        frontier = _keep(step)
        if frontier.isEmpty():
            break
        seen = seen.unionByName(frontier)
    return seen
