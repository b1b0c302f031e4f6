"""Exact duplicates found by sorting documents by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import ascii_lower, read_table

# Copies of one text are sorted in up to this many runs, so that a text held
# by a large part of all documents is spread over as many tasks.
SLICES = 64
# Splitters of the range partitioning are sampled from this many leading
# characters and the text's digest, which bounds what the sample holds.
LEADING_CHARACTERS = 48


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row telling which copy of its text stays.

    Texts are compared whole after lower-casing A-Z; NULL counts as empty.
    Rows are range-partitioned and sorted by content, so equal texts become
    neighbours; each run of equal neighbours yields its largest identifier and
    its length, and the runs of one text are then combined.  The largest
    identifier of a text stays.  Rows that repeat an identifier with the same
    text are marked alike; a NULL identifier stays only if its whole group has none.

    Returns the identifier, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    text = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
    keyed = docs.select(F.col(id_column).alias("_id"), text.alias("_text")).select(
        "_id",
        "_text",
        F.sha2("_text", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("_id"), F.lit(SLICES)).cast("int").alias("_slice"),
    )
    by_content = keyed.withColumn("_lead", F.substring("_text", 1, LEADING_CHARACTERS)).repartitionByRange(
        "_lead", "text_sha256", "_slice"
    )
    run = Window.partitionBy("_lead", "text_sha256", "_slice", "_text").orderBy("_id")
    # The last row of a run has the largest identifier, and its number is the run's length.
    runs = (
        by_content.select(
            "text_sha256",
            "_slice",
            F.col("_id").alias("_run_keep"),
            F.row_number().over(run).alias("_run_size"),
            F.lead(F.lit(1)).over(run).alias("_next"),
        )
        .where(F.col("_next").isNull())
        .drop("_next")
    )
    same_text = Window.partitionBy("text_sha256")
    groups = runs.select(
        "text_sha256",
        "_slice",
        F.max("_run_keep").over(same_text).alias("keep_id"),
        F.sum("_run_size").over(same_text).alias("group_size"),
    )
    return keyed.drop("_text").join(groups, ["text_sha256", "_slice"]).select(
        F.col("_id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row per text, the one with the largest identifier; all columns unchanged.

    Texts are equal as in :func:`mark_copies`.  Rows are chosen as a whole, not
    by identifier: identifiers may be NULL or repeated with other texts.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return (
        docs.select(F.sha2(text, 256).alias("digest"), F.struct("doc_id").alias("order"), F.struct(*docs.columns).alias("row"))
        .groupBy("digest")
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every text of ``documents`` stays, one row per document."""
    return mark_copies(read_table(spark, folder, "documents"))
