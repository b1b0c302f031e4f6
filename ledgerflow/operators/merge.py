"""Keyed merge (upsert) of a delivery into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reject_repeated_keys(incoming: DataFrame, keys: Sequence[str], table: str = "delivery") -> DataFrame:
    """``incoming`` unchanged, but the job raises if a key occurs on more than one row.

    The count is a window over the key, so the check shares the shuffle by key
    that the merge needs anyway.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = F.lit(f"{table}: key ({', '.join(keys)}) repeated within one delivery")
    return (
        incoming.withColumn("_copies", n)
        .where(F.when(F.col("_copies") > 1, F.raise_error(message)).otherwise(F.lit(True)))
        .drop("_copies")
    )


def overlay(current: DataFrame, delivered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every stored row whose key ``delivered`` lacks, plus every delivered row."""
    kept = current.join(delivered.select(*keys), list(keys), "left_anti")
    return kept.select(*current.columns).unionByName(delivered.select(*current.columns))


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str], table: str = "delivery") -> DataFrame:
    """Every stored row whose key the delivery lacks, plus every delivered row.

    A delivered row replaces all columns of the stored row with its key, NULLs
    included; nothing is deleted.  A key repeated within the delivery fails
    the job.  The result only depends on the two inputs, so merging the same
    delivery twice gives the same table.
    """
    return overlay(current, reject_repeated_keys(incoming, keys, table), keys)
