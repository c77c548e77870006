"""Small helpers for tables on their way through an operator."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoresh.session import scratch_path

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes that a Python worker gets at once. Both it and the executor hold a whole batch, however long its texts are.
BATCH = 1 << 22


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Jobs that run inside have ``value`` for the session's setting ``key``."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs that run inside remove their shuffle files as they end, not when the driver next collects garbage."""
    return setting(spark, CLEAN_UP, "true")


def stored(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """``frame`` written to the shared folder and read back, so that a lost executor costs one step.

    ``options`` are those of Spark's Parquet writer.
    """
    path = scratch_path(frame.sparkSession, name)
    with brief_shuffles(frame.sparkSession), setting(frame.sparkSession, BATCH_BYTES, str(BATCH)):
        frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` is called that in any case."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name
