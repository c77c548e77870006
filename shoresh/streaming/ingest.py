"""Land logs as tables, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def browse_log(requests: DataFrame) -> DataFrame:
    """The page log unchanged; the file sink's commit log keeps every request exactly once."""
    return requests


def login_attempts_deduplicated(attempts: DataFrame) -> DataFrame:
    """Attempts with copies removed; the de-duplication state remembers every id seen."""
    return attempts.dropDuplicates(["attempt_id"])
