"""Group documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more.

All documents agree on one order of shingles, frequent ones last. Two similar sets must then
share ``need`` shingles among the first few of both: the prefix. A document with common
shingles in its prefix would meet many others, so it takes a longer prefix and asks for more
shared shingles; each document's choice is the one with the least estimated cost. Sets that
share enough are compared in full.

Equal sets are one node throughout. Large groups of near copies are linked to a few members
first, then to others in further rounds for as long as that joins components. After that, only
pairs between different components are looked at, so a group never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.components import connected_components
from shoresh.llm.shingles import mix, shingle_sets
from shoresh.llm.tables import free_name, stored
from shoresh.llm.text_arrays import ragged_index, slices, text_slices
from shoresh.sources.tables import read_table

#: Two sets link when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: Counters of the frequency sketch, and the parts in which it is added up.
COUNTERS, PARTS = 1 << 22, 256
#: Numbers of shared prefix shingles that a document can ask for.
NEEDS = np.array([1, 2, 4, 8, 16, 32, 64, 96])
#: Cost of comparing two sets in full, in shingles moved, and the other documents that even an
#: uncommon shingle meets on average.
COMPARE, CHANCE = 8, 0.25
#: Prefix shingles in a bucket, and in what a task sends at once.
BUCKET, SENT = 1 << 17, 1 << 19
#: Bytes of text whose shingles are in a task's memory at once.
SLICE = 1 << 18
#: Group members that all others are compared with first.
PIVOTS = 3
#: Members that those still outside are compared with in each further round.
DRAWN = 8
#: Nodes in a block, and shared shingles that a task counts at once, in the last search between components.
#: Counting takes some 40 bytes for each of them.
BLOCK, COUNTED = 1 << 13, 1 << 19
#: Places in the bit map of wanted sets.
ASKED = 1 << 22

#: Columns that describe a node in the search between components.
MEMBER = ("node", "n", "rest", "own", "all_rare", "component")

CLASS_BITS = ~np.uint64(7)


def set_signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets; its last three bits are 0."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)) & CLASS_BITS


def least_overlap(counts: np.ndarray) -> np.ndarray:
    """Shingles that a set shares with any similar one, at least."""
    return -(-SIMILAR * counts // 100)


def summarise(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, row, n and signature; for each task also the parts of its shingle counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.uint32)
        for part in text_slices(batches, limit=SLICE):
            hashes, counts = shingle_sets(part.column("text"))
            np.add.at(seen, (hashes % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array(counts), pa.array(set_signatures(hashes, counts).view(np.int64)),
                 pa.nulls(len(counts), pa.int32()), pa.nulls(len(counts), pa.binary())], names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(PARTS, pa.int64())] * 4 + [pa.array(range(PARTS), pa.int32()),
                                                 pa.array([np.minimum(p, 65535).astype(np.uint16).tobytes() for p in np.split(seen, PARTS)], pa.binary())], names)

    names = ["doc_id", "row", "n", "signature", "part", "seen"]
    return docs.mapInArrow(read, "doc_id long, row long, n long, signature long, part int, seen binary")


def add_up(summary: DataFrame) -> np.ndarray:
    """The frequency sketch of all documents: one array of fixed size."""

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(seen, np.uint16).astype(np.int64) for seen in part["seen"])
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pd.DataFrame({"part": part["part"][:1], "total": [total.tobytes()]})

    rows = summary.where("part IS NOT NULL").groupBy("part").applyInPandas(add, "part int, total binary").collect()
    parts = {r["part"]: np.frombuffer(r["total"], np.uint32) for r in rows}
    return np.concatenate([parts.get(i, np.zeros(COUNTERS // PARTS, np.uint32)) for i in range(PARTS)])


def commonness(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """How many sets have each shingle, as far as that stands out in ``sketch``; 0 for uncommon ones."""
    # A counter adds up unrelated shingles; only what stands out from that is known to be common.
    usual = max(1.0, sketch.mean())
    return np.maximum(sketch[(hashes % np.uint64(COUNTERS)).astype(np.int64)] - usual - 3 * usual**0.5, 0)


def order_groups(common: np.ndarray) -> np.ndarray:
    """First part of the order of shingles; uncommon ones are in group 0."""
    return np.log2(1 + common).astype(np.int64)


def prefixes(hashes: np.ndarray, counts: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all prefix shingles in ``hashes`` sorted anew, their numbers, and each set's need.

    Returns the shingles in prefix order first.
    """
    common = commonness(hashes, sketch)
    group = order_groups(common)
    of = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, group, of))
    hashes, common = hashes[order], common[order]
    # A set that meets m shingles of others in its prefix shares k of them with at most m / k.
    # Whole sixteenths add up exactly, so equal sets choose alike whatever lies before them.
    met = np.concatenate([[0], np.cumsum(np.rint(16 * (common + CHANCE)).astype(np.int64))])
    starts, least = np.cumsum(counts) - counts, least_overlap(counts)
    cost = np.full((len(NEEDS), len(counts)), np.inf)
    for row, need in enumerate(NEEDS):
        fits = need <= np.maximum(least, 1)
        length = np.minimum(counts - least + need, counts)
        cost[row, fits] = (length + COMPARE * (met[starts + length] - met[starts]) / 16 / need)[fits]
    choice = cost.argmin(axis=0)
    return hashes, np.minimum(counts - least + NEEDS[choice], counts), choice


def exchange(docs: DataFrame, sketch, buckets: int) -> DataFrame:
    """Prefix shingles by bucket of their hash, packed: bucket, shingles and the node of each."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            shingles, nodes = (np.concatenate(x) for x in zip(*held))
            held.clear()
            bucket = (mix(shingles) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            there, starts = np.unique(bucket[order], return_index=True)
            cuts = np.append(starts, len(order)).tolist()
            shingles, nodes = shingles[order], nodes[order]
            return pa.RecordBatch.from_arrays(
                [pa.array(there, pa.int64())] + [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                                                 for x in (shingles, nodes)], ["bucket", "shingles", "nodes"])

        counted = sketch.value
        for part in text_slices(batches, limit=SLICE):
            hashes, counts = shingle_sets(part.column("text"))
            ordered, lengths, choice = prefixes(hashes, counts, counted)
            nodes = set_signatures(hashes, counts) | choice.astype(np.uint64)
            # Copies within a slice send their shingles once.
            _, first = np.unique(nodes, return_index=True)
            first = first[counts[first] > 0]
            starts = np.cumsum(counts) - counts
            held.append((ordered[ragged_index(starts[first], lengths[first])], np.repeat(nodes[first], lengths[first])))
            if sum(len(s) for s, _ in held) > SENT:
                yield packed()
        if held:
            yield packed()

    return docs.mapInArrow(send, "bucket long, shingles binary, nodes binary")


def meet(packed: DataFrame, sketch) -> DataFrame:
    """Prefix shingles that several nodes share: shingle, node and the group's ``PIVOTS`` pivots.

    ``common`` tells whether the shingle is a common one. One of a node's rows in a bucket has the
    number of its uncommon prefix shingles there that no other node's prefix has, as ``own``.
    """

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        shingles = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["shingles"]])
        nodes = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["nodes"]])
        order = np.lexsort((nodes, shingles))
        shingles, nodes = shingles[order], nodes[order]
        new = np.ones(len(nodes), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
        shingles, nodes = shingles[new], nodes[new]
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        sizes = np.diff(np.append(starts, len(shingles)))
        shared = np.repeat(sizes > 1, sizes)
        single = nodes[~shared][order_groups(commonness(shingles[~shared], sketch.value)) == 0]
        shingles, nodes, sizes = shingles[shared], nodes[shared], sizes[sizes > 1]
        out = {"shingle": shingles.view(np.int64), "node": nodes.view(np.int64),
               "common": order_groups(commonness(shingles, sketch.value)) > 0, "own": np.zeros(len(nodes), np.int64)}
        present, at = np.unique(nodes, return_index=True)
        single = np.sort(single)
        out["own"][at] = np.searchsorted(single, present, "right") - np.searchsorted(single, present)
        # A copy with few changes of its own meets the most others, so it makes the best pivot.
        _, of = np.unique(nodes, return_inverse=True)
        met = np.bincount(of, np.repeat(sizes, sizes))[of].astype(np.uint64) if len(nodes) else nodes
        for k in range(PIVOTS):
            tie = mix(nodes + np.uint64(k))
            rank = (np.minimum(met, np.uint64(2**31)) << np.uint64(32)) | (tie >> np.uint64(32))
            rank[tie % np.uint64(PIVOTS) != 0] >>= np.uint64(8)  # other members first for each pivot
            order = np.lexsort((nodes, rank, np.repeat(np.arange(len(sizes)), sizes)))
            out[f"pivot{k}"] = np.repeat(nodes[order[np.cumsum(sizes) - 1]], sizes).view(np.int64)
        return pd.DataFrame(out)

    pivots = ", ".join(f"pivot{k} long" for k in range(PIVOTS))
    return packed.groupBy("bucket").applyInPandas(match, f"shingle long, node long, common boolean, own long, {pivots}")


def enough_shared(pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b, count) that share as many prefix shingles as either side asks for."""
    needs = F.array(*[F.lit(int(n)) for n in NEEDS])
    return pairs.where(F.col("count") >= F.least(F.get(needs, F.expr("int(a & 7)")), F.get(needs, F.expr("int(b & 7)"))))


def read_sets(docs: DataFrame, pairs: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """``sets`` with those of all nodes in ``pairs`` added: signature, n and shingles.

    The texts are read again where they lie, unless ``sets`` has all. A bit map of fixed size tells
    most of the sets that nobody asks for, so that few are moved; the join then leaves exactly the
    right ones.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).select(F.expr("node & -8").alias("signature")).distinct()
    if sets is not None:
        wanted = stored(wanted.join(sets, "signature", "left_anti"), "wanted")
        if wanted.isEmpty():
            return sets
    places = wanted.select(F.expr(f"pmod(shiftright(signature, 3), {ASKED})").cast("int").alias("place")).distinct().toPandas()
    asked = np.zeros(ASKED, bool)
    asked[places["place"].to_numpy()] = True
    asked = docs.sparkSession.sparkContext.broadcast(np.packbits(asked))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sent = np.unpackbits(asked.value).astype(bool), set()
        for part in text_slices(batches, limit=SLICE):
            hashes, counts = shingle_sets(part.column("text"))
            signatures = set_signatures(hashes, counts).view(np.int64)
            ends = np.cumsum(counts)
            chosen = {int(signatures[i]): i for i in np.flatnonzero(bits[(signatures >> 3) % ASKED] & (counts > 0))}
            chosen = {k: i for k, i in chosen.items() if k not in sent}
            sent.update(chosen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(chosen), pa.int64()), pa.array([int(counts[i]) for i in chosen.values()], pa.int64()),
                 pa.array([hashes[ends[i] - counts[i]:ends[i]].view(np.int64) for i in chosen.values()], pa.list_(pa.int64()))],
                ["signature", "n", "shingles"])

    found = docs.select("text").mapInArrow(read, "signature long, n long, shingles array<long>")
    found = stored(found.join(wanted, "signature", "left_semi").dropDuplicates(["signature"]), "sets")
    return found if sets is None else sets.unionByName(found)


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``sets`` are similar."""

    left = sets.select(F.col("signature").alias("of_a"), F.col("shingles").alias("left"), F.col("n").alias("n_left"))
    right = sets.select(F.col("signature").alias("of_b"), F.col("shingles").alias("right"), F.col("n").alias("n_right"))
    pairs = pairs.select("a", "b", F.expr("a & -8").alias("of_a"), F.expr("b & -8").alias("of_b"))
    # Sizes alone rule out many pairs before their sets are moved.
    sized = pairs.join(left.drop("left"), "of_a").join(right.drop("right"), "of_b").where(
        f"100 * least(n_left, n_right) >= {SIMILAR} * greatest(n_left, n_right)").select("a", "b", "of_a", "of_b")
    both = F.size(F.array_intersect("left", "right"))
    return sized.join(left, "of_a").join(right, "of_b").where(
        (100 + SIMILAR) * both >= SIMILAR * (F.col("n_left") + F.col("n_right"))).select("a", "b")


def members_of(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each node of ``shared``: n, rest, own, uncommon and all_rare.

    ``rest`` counts the shingles behind the prefix, ``uncommon`` the uncommon ones in it, and ``own``
    those of them that no other prefix has. With ``all_rare``, the prefix reaches common shingles, so
    it has all uncommon ones of the set.
    """
    needs = F.array(*[F.lit(int(n)) for n in NEEDS])
    rest = F.greatest(F.ceil(F.col("n") * SIMILAR / 100) - F.get(needs, F.expr("int(node & 7)")), F.lit(0))
    return shared.groupBy("node").agg(F.sum("own").alias("own"), (F.sum("own") + F.count_if(~F.col("common"))).alias("uncommon"), F.max("common").alias("all_rare")).withColumn(
        "signature", F.expr("node & -8")).join(sizes, "signature").select("node", "n", rest.alias("rest"), "own", "uncommon", "all_rare")


def same_shingle() -> Column:
    """Joins on ``shingle`` and ``same``; the hash keeps the join's own shuffle, which Spark can split."""
    return (F.col("shingle") == F.col("same")) & (F.hash("shingle") == F.hash("same"))


def between_components(shared: DataFrame, members: DataFrame, components: DataFrame) -> DataFrame:
    """Shingles of ``shared`` (shingle, node, common) that lie in several ``components`` (node, component).

    Adds what ``members`` has, the node's component and the one that most of the shingle's nodes are in.
    """
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = shared.select("shingle", "node", "common").join(placed, "node")
    main = placed.groupBy("shingle", "component").count().groupBy(F.col("shingle").alias("same")).agg(
        F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("components")).where("components > 1")
    return placed.join(main, same_shingle()).drop("same", "components")


def possible_pairs(nodes: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that share enough prefix shingles to be similar.

    Where a set has all its uncommon shingles in its prefix, it lacks the other's own ones. Similar
    sets have few such differences, so many pairs end in the join.
    """
    others = others.select(F.col("shingle").alias("same"), *[F.col(c).alias(f"other_{c}") for c in MEMBER])
    both = F.col("n") + F.col("other_n")
    differences = F.when(F.col("other_all_rare"), F.col("own")).otherwise(0) + F.when(F.col("all_rare"), F.col("other_own")).otherwise(0)
    met = nodes.join(others, same_shingle() & (F.col("component") != F.col("other_component")) & (
        differences * (100 + SIMILAR) <= both * (100 - SIMILAR)))
    # All that two sets share is in both prefixes, or behind the one that ends first.
    counted = met.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"), both.alias("both"),
                         F.greatest("rest", "other_rest").alias("rest")).groupBy("a", "b", "both", "rest").count()
    return enough_shared(counted).where((F.col("count") + F.col("rest")) * (100 + SIMILAR) >= F.col("both") * SIMILAR).select("a", "b")


def count_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs (a, b) of a node that looks and one of the block which can be similar, by the bounds of ``possible_pairs``."""
    looking, there = (rows[rows["looks"] == side].reset_index(drop=True) for side in (True, False))
    if looking.empty or there.empty:
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    shingles = np.concatenate(there["shingles"].to_numpy())
    owner = np.repeat(np.arange(len(there)), there["shingles"].map(len))
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    sought, lengths = np.concatenate(looking["shingles"].to_numpy()), looking["shingles"].map(len).to_numpy()
    first = np.searchsorted(shingles, sought)
    met = np.searchsorted(shingles, sought, "right") - first
    ends = np.concatenate([[0], np.cumsum(lengths)])
    work = np.concatenate([[0], np.cumsum(met)])[ends] + len(there) * np.arange(len(ends))

    mine, other = ({c: side[c].to_numpy() for c in (*MEMBER, "outside")} for side in (looking, there))
    found = []
    for start, end in slices(work, COUNTED):
        part = slice(ends[start], ends[end])
        of = np.repeat(np.repeat(np.arange(end - start), lengths[start:end]), met[part])
        counts = np.bincount(of * len(there) + owner[ragged_index(first[part], met[part])])
        pair = np.flatnonzero(counts)
        a, b = {c: x[start + pair // len(there)] for c, x in mine.items()}, {c: x[pair % len(there)] for c, x in other.items()}
        both, shared = a["n"] + b["n"], counts[pair]
        left_a, left_b = a["n"] - a["own"] * b["all_rare"], b["n"] - b["own"] * a["all_rare"]
        most = np.minimum(np.minimum(left_a, left_b), shared + np.maximum(a["rest"], b["rest"]))
        # Of two nodes outside, one looks for the other.
        keep = (a["component"] != b["component"]) & (~b["outside"] | (a["node"] < b["node"])) & (
            shared >= np.minimum(NEEDS[a["node"] & 7], NEEDS[b["node"] & 7])) & (most * (100 + SIMILAR) >= both * SIMILAR) & (
            (both - left_a - left_b) * (100 + SIMILAR) <= both * (100 - SIMILAR))
        found.append(np.stack([np.minimum(a["node"], b["node"])[keep], np.maximum(a["node"], b["node"])[keep]]))
    a, b = np.concatenate(found, axis=1)
    return pd.DataFrame({"a": a, "b": b})


def pairs_in_blocks(open_: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components in ``open_`` that can be similar.

    Nodes that meet in the same places form blocks of bounded size. A node outside the main component
    of a shingle goes once to each block that has any of its shingles, and shared shingles are
    counted there, so a pair costs no row unless it may be a link.
    """
    total = open_.agg(F.approx_count_distinct("node")).first()[0]
    home = F.pmod(F.xxhash64("main"), F.lit(max(1, total // BLOCK)))
    nodes = open_.groupBy("node").agg(
        F.mode(home, True).alias("home"), F.max(F.col("component") != F.col("main")).alias("outside"),
        F.collect_list("shingle").alias("shingles"), *[F.first(c).alias(c) for c in MEMBER[1:]])
    nodes = stored(nodes, "nodes")
    parts = nodes.groupBy(F.col("home").alias("block_home")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    # The hash keeps the joins' own shuffles, which Spark can split where a home is large.
    at_home = (F.col("home") == F.col("block_home")) & (F.hash("home") == F.hash("block_home"))
    part, turn = (F.pmod(F.xxhash64("node", F.lit(k)), "parts").cast("int") for k in (0, 1))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["shingles", "outside", *MEMBER]

    there = nodes.join(parts, at_home).select(*columns, "home", part.alias("part"), every.alias("turn"), F.lit(False).alias("looks"))
    homes = nodes.select(F.explode("shingles").alias("same"), "home").distinct()
    seekers = nodes.where("outside")
    visits = seekers.select("node", F.explode("shingles").alias("shingle")).join(homes, same_shingle()).select("node", "home").distinct()
    looking = seekers.drop("home").join(visits, "node").join(parts, at_home).select(
        *columns, "home", every.alias("part"), turn.alias("turn"), F.lit(True).alias("looks"))
    return there.unionByName(looking).groupBy("home", "part", "turn").applyInPandas(count_in_block, "a long, b long")


def pairs_by_uncommon(open_: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components in ``open_`` that share an uncommon shingle and can be similar.

    Few nodes have an uncommon shingle, so these pairs grow with the nodes. Common shingles aren't
    joined: two nodes share at most as many as the one with fewer has.
    """
    bounds = ("n", "rest", "uncommon", "all_rare", "commons")
    nodes = open_.groupBy("node").agg(F.count_if("common").alias("commons"), *[F.first(c).alias(c) for c in bounds[:-1]])
    rare = open_.where("NOT common").select("shingle", "node", "component")
    others = rare.select(F.col("shingle").alias("same"), F.col("node").alias("other"), F.col("component").alias("other_component"))
    met = rare.join(others, same_shingle() & (F.col("node") < F.col("other")) & (F.col("component") != F.col("other_component")))
    met = met.groupBy(F.col("node").alias("a"), F.col("other").alias("b")).agg(F.count(F.lit(1)).alias("met"))
    for side in "ab":
        met = met.join(nodes.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in bounds]), side)
    # A set whose prefix has all its uncommon shingles lacks those of the other prefix that it doesn't share.
    met = met.withColumns({
        "count": F.expr("met + least(commons_a, commons_b)"), "both": F.expr("n_a + n_b"),
        "apart": F.expr("if(all_rare_a, uncommon_b - met, 0) + if(all_rare_b, uncommon_a - met, 0)")})
    return enough_shared(met).where(
        f"(count + greatest(rest_a, rest_b)) * {100 + SIMILAR} >= both * {SIMILAR} AND apart * {100 + SIMILAR} <= both * {100 - SIMILAR}").select("a", "b")


def pairs_by_common(open_: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components in ``open_`` that share common shingles only and can be similar.

    Both prefixes then have all uncommon shingles of their sets, which are differences. So only nodes
    with few of them take part: members of large groups, and those left beside one.
    """
    return pairs_in_blocks(open_.where(f"common AND uncommon * {SIMILAR} <= n * {100 - SIMILAR}").withColumn("own", F.col("uncommon")))


def draw_pivots(open_: DataFrame, turn: int) -> DataFrame:
    """For each shingle some of its nodes with the fewest shingles of their own: they are similar to the most others."""
    best = F.struct(F.col("own") / F.col("n"), "node")
    return open_.groupBy("shingle", F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(DRAWN)).alias("draw")).agg(
        *[F.min_by(c, best).alias(c) for c in MEMBER])


def joined_by(components: DataFrame) -> DataFrame:
    """One link (a, b) for each node that isn't its component's smallest."""
    return components.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))


def thinned(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) with the same components: one for each ``a``, whose other partners are linked to its first.

    Meant for few partners of each ``a``, which many of them have in common.
    """
    near = links.groupBy("a").agg(F.min("b").alias("first"), F.collect_set("b").alias("partners"))
    near = near.select("a", "first", F.explode("partners").alias("b"))
    return near.select(F.when(F.col("b") == F.col("first"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("first").alias("b")).distinct()


def row_hash() -> Column:
    """The same for rows with one doc_id and one text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def similar_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    The component is the smallest doc_id that links lead to, its own included. A null or empty
    text has no shingles and no links. Repeated rows are equal documents. A row without doc_id
    counts as a link between others but names no component. Other columns are ignored.
    """
    return grouped_rows(docs).select("doc_id", "n_shingles", "component_id")


def grouped_rows(docs: DataFrame) -> DataFrame:
    """What ``similar_groups`` returns, with each row's hash as ``row`` and its group as ``component``."""
    spark = docs.sparkSession
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", row_hash().alias("row"))

    summary = stored(summarise(docs), "summary")
    sketch = add_up(summary)
    rows = summary.where("part IS NULL").select("doc_id", "row", "n", "signature")
    total = int(sketch.sum(dtype=np.int64))
    counted = spark.sparkContext.broadcast(sketch)
    shared = stored(meet(exchange(docs, counted, max(1, total // 3 // BUCKET + 1)), counted), "shared")
    stars = [enough_shared(shared.where(f"node <> pivot{k}").groupBy(F.col("node").alias("a"), F.col(f"pivot{k}").alias("b")).count())
             .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")) for k in range(PIVOTS)]
    first = stored(stars[0].unionByName(stars[1]).unionByName(stars[2]).distinct(), "stars")
    sets = read_sets(docs, first)
    tried = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    components = connected_components(stored(thinned(similar(first, sets)), "links"))
    members = stored(members_of(shared, rows.select("signature", "n").distinct()), "members")
    open_, turn = stored(between_components(shared, members, components), "open"), 0
    outside, before = open_.where("component <> main"), float("inf")
    # Further rounds pay while they bring many nodes into the main components.
    while (left := outside.count()) < 0.8 * before:
        before, turn = left, turn + 1
        pairs = stored(possible_pairs(outside, draw_pivots(open_, turn)).join(tried, ["a", "b"], "left_anti"), "pairs")
        sets, tried = read_sets(docs, pairs, sets), tried.unionByName(pairs)
        components = connected_components(stored(joined_by(components).unionByName(similar(pairs, sets)), "links"))
        open_ = stored(between_components(open_, members, components), "open")
        outside = open_.where("component <> main")

    pairs = pairs_by_uncommon(open_).unionByName(pairs_by_common(open_)).distinct()
    pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
    links = joined_by(components).unionByName(stored(similar(pairs, read_sets(docs, pairs, sets)), "links"))

    # Nodes of equal sets become one here, so that each signature has one component.
    same = links.select(F.expr("a & -8").alias("a"), F.expr("b & -8").alias("b"))
    component = connected_components(same).withColumnRenamed("node", "signature")
    joined = rows.join(component, "signature", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "signature")))
    smallest = joined.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "component", "left").select(
        "doc_id", "row", "component", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the one with the smallest doc_id.

    Of rows that share doc_id and text one stays; another text under the same doc_id is a document
    of its own. Rows without a doc_id stay.
    """
    groups = stored(grouped_rows(docs).where("doc_id IS NOT NULL"), "groups")
    first = groups.where("doc_id = component_id").groupBy(F.coalesce("component", "row")).agg(F.min("row").alias("row"))
    key = free_name(docs, "row_key")
    others = groups.select("row").distinct().join(first, "row", "left_anti").withColumnRenamed("row", key)
    repeated = groups.groupBy(F.col("row").alias(key)).count().where("count > 1").select(key)
    kept = docs.withColumn(key, row_hash()).join(others, key, "left_anti")
    once = kept.join(repeated, key, "left_semi").dropDuplicates([key])
    return kept.join(repeated, key, "left_anti").unionByName(once).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set, and the group of near copies it belongs to."""
    return similar_groups(read_table(spark, folder, "documents"))
