"""Checks the stored tables never enforced, and validation of change logs before applying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoresh.operators.keyed import CREATE, DELETE, NEW_ID, OPS, UPDATE


def _versions(df: DataFrame, key: str) -> DataFrame:
    """Per key: rows and distinct full rows (NULLs equal), without a distinct aggregate."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(key).agg(F.sum("_copies").alias("n_rows"),
                                    F.count(F.lit(1)).alias("n_versions"))


def accounts_integrity(accounts: DataFrame) -> DataFrame:
    """Ids held by more than one row, the NULL id as one group; conflicting = several versions."""
    report = _versions(accounts.select("id", "name", "password", "role"), "id")
    return (report.where(F.col("n_rows") > 1)
            .select("id", F.col("n_rows").cast("bigint"), "n_versions",
                    (F.col("n_versions") > 1).alias("conflicting")))


def roots_integrity(roots: DataFrame, letters: DataFrame) -> DataFrame:
    """Per root key: repeated rows and versions, parents naming nothing, spelling outside the parent."""
    columns = ["root", "parent", "action", "object", "abstract", "definition"]
    versions = _versions(roots.select(*columns), "root")
    nodes = (letters.select(F.col("letter").alias("_node"))
             .unionByName(roots.select(F.col("root").alias("_node")))
             .where(F.col("_node").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    edges = roots.select("root", "parent").distinct()
    flagged = edges.join(nodes, F.col("parent") == F.col("_node"), "left").select(
        "root",
        (F.col("parent").isNull() | F.col("_known").isNull()).alias("_missing"),
        F.coalesce(~F.col("root").startswith(F.col("parent")), F.lit(False)).alias("_outside"),
    )
    flags = flagged.groupBy("root").agg(F.max("_missing").alias("missing_parent"),
                                        F.max("_outside").alias("outside_prefix"))
    return versions.join(flags, "root").select(
        "root", F.col("n_rows").cast("bigint"), "n_versions", "missing_parent", "outside_prefix")


def _not_exact_op(op: Column) -> Column:
    return F.coalesce(~op.isin(*OPS), F.lit(True))


def account_change_reason(changes: DataFrame) -> Column:
    """Why an account change cannot be applied, tested in order; NULL when it can."""
    op, id_ = F.col("op"), F.col("id")
    missing = F.col("name").isNull() | F.col("password").isNull() | F.col("role").isNull()
    return (F.when(_not_exact_op(op), F.lit("bad_op"))
             .when(id_.isNull(), F.lit("no_id"))
             .when(op.isin(UPDATE, CREATE) & missing, F.lit("missing_field"))
             .when(op.isin(DELETE, UPDATE) & (id_ == NEW_ID), F.lit("no_id")))


def root_change_reason(changes: DataFrame) -> Column:
    """Why a root change cannot be applied, tested in order; NULL when it can."""
    op = F.col("op")
    return (F.when(_not_exact_op(op), F.lit("bad_op"))
             .when(op.isin(CREATE, UPDATE) & F.col("parent").isNull(), F.lit("missing_parent")))


def with_reason(changes: DataFrame, reason: Column) -> DataFrame:
    """Attach a reason column computed by one of the functions above."""
    return changes.withColumn("reason", reason)
