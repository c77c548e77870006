"""Merge a stream of user changes into the users table, one versioned write per micro-batch.

Changes may arrive out of ``seq`` order, and an id generated for a create depends on every
create before it in ``seq`` order, so a micro-batch cannot be applied on its own. Each
micro-batch therefore merges its valid changes into a change log table and rebuilds the
users table from the fixed snapshot and that log with the batch apply (one join plan).
The log is compacted on every merge to what the apply reads: per id the last update or
delete and the creates after it, plus the creates asking for an id, so it stays about as
large as the users table however long the stream runs. Both writes record the
micro-batch id, and a replayed micro-batch finds them and skips, so each change is
applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoresh.operators import keyed
from shoresh.operators.quality import account_change_reason, with_reason
from shoresh.schemas import USER_COLUMNS
from shoresh.sources.json_table import JsonTable


def _done(table: JsonTable, batch_id: int) -> bool:
    commit = table.latest()
    return commit is not None and commit["meta"].get("batch_id", -1) >= batch_id


def _append(table: JsonTable, rows: DataFrame, batch_id: int, compact_key: str | None = None) -> None:
    if _done(table, batch_id):
        return
    merged = table.read().unionByName(rows.select(*table.schema.fieldNames()))
    if compact_key is not None:
        merged = keyed.compact_changes(merged, compact_key)
    table.replace(merged, meta={"batch_id": batch_id})


def merge_account_changes(changes: DataFrame, snapshot: DataFrame, users: JsonTable, log: JsonTable,
                          quarantine: JsonTable, checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start the merge of ``changes`` into ``users``; progress lives in ``checkpoint``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        checked = with_reason(batch, account_change_reason(batch))
        _append(log, checked.where(F.col("reason").isNull()).drop("reason"), batch_id, compact_key="id")
        _append(quarantine, checked.where(F.col("reason").isNotNull()), batch_id)
        if _done(users, batch_id):
            return
        valid = log.read().select("seq", "op", *USER_COLUMNS)
        explicit, generated = keyed.split_new_ids(valid, snapshot)
        users.replace(keyed.apply_changes(snapshot, explicit, "id", USER_COLUMNS, generated=generated),
                      meta={"batch_id": batch_id})

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
