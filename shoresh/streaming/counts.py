"""Keep every parent's child count current while changes to the roots arrive in any order.

Counts are stored as differences: a micro-batch adds, for each parent it touches, how many children
came or went, and the count is the sum. To find them, only the roots that the batch names are looked
at: their rows are worked out from the original table and the changes seen so far, without and with
the batch. A late change that a newer one has overruled thus changes nothing.

A batch first commits its differences and then its changes, each with its number. If a run stops in
between, the batch is replayed: its differences are there already and only the changes are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoresh.operators import keyed
from shoresh.operators.quality import root_change_reason, with_reason
from shoresh.schemas import COUNT
from shoresh.sources.json_table import JsonTable

DIFFERENCES = StructType([StructField("parent", StringType()), StructField(COUNT, LongType())])
CHANGES = StructType([StructField("seq", LongType()), StructField("op", StringType()),
                      StructField("root", StringType()), StructField("parent", StringType())])
#: After so many micro-batches the stored differences and changes are summed up in one write.
COMPACT_EVERY = 50


def _add(table: JsonTable, rows: DataFrame, batch_id: int, compacted) -> None:
    """Add the rows of a micro-batch to ``table``, once."""
    commit = table.latest()
    if commit and commit["meta"]["batch_id"] >= batch_id:
        return
    version = commit["version"] if commit else 0
    meta = {"batch_id": batch_id}
    if version % COMPACT_EVERY == COMPACT_EVERY - 1:
        table.replace(compacted(table.read(commit).unionByName(rows)), meta, expected_version=version)
    else:
        table.replace(rows, meta, expected_version=version, keep=True)


def current_counts(differences: DataFrame) -> DataFrame:
    """(parent, root_count) of every parent that has children."""
    return differences.groupBy("parent").agg(F.sum(COUNT).alias(COUNT)).where(F.col(COUNT) != 0)


def keep_child_counts(changes: DataFrame, roots: DataFrame, counts: JsonTable, log: JsonTable, quarantine: JsonTable,
                      checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping ``counts`` current with the streamed ``changes`` to ``roots``, the fixed original table.

    ``roots`` must hold root and parent of its distinct rows. Changes that can't apply go to
    ``quarantine`` with the reason. Progress lives in ``checkpoint``.
    """
    if counts.latest() is None:
        counts.replace(roots.groupBy("parent").agg(F.count(F.lit(1)).alias(COUNT)), {"batch_id": -1}, expected_version=0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = with_reason(batch, root_change_reason(batch)).persist()
        new = checked.where("reason IS NULL").select(*CHANGES.fieldNames())
        named = new.select("root").distinct()
        rows = roots.join(named, "root", "left_semi")
        seen = log.read().join(named, "root", "left_semi")

        def children(known: DataFrame, sign: int) -> DataFrame:
            now = keyed.apply_changes(rows, known, "root", ["root", "parent"], distinct_first=False)
            return now.groupBy("parent").agg((F.count(F.lit(1)) * sign).alias(COUNT))

        moved = children(seen.unionByName(new), 1).unionByName(children(seen, -1))
        _add(counts, current_counts(moved), batch_id, current_counts)
        _add(log, new, batch_id, lambda known: keyed.compact_changes(known, "root"))
        _add(quarantine, checked.where("reason IS NOT NULL"), batch_id, lambda rejected: rejected)
        checked.unpersist()

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
