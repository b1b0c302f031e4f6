"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut_lineage, read_table, word_count

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Documents of a source are ordered in blocks of about this many rows.
BLOCK_ROWS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The words each source gives to a mix as large as the corpus.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code-point order, NULL last, take the weights in turn.  A source gives at
    most ``max_epochs`` times its size; what it cannot give is shared among the
    others by weight until none is above its limit.  Sources are ranked by
    limit over weight: a source is at its limit exactly when the level of all
    sources from it on reaches its own.

    Adds ``source_no`` and ``target``.  The table has one row per source, so
    ordering it in one task is no bottleneck.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(ordered))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")
    )
    limits = numbered.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
    by_level = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    ) / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    levels = limits.withColumn("_level", shared).withColumn(
        "_free", F.col("_limit") > F.col("_weight") * F.col("_level")
    )
    # The first source below its limit sets the level for all sources after it.
    level = F.min(F.when(F.col("_free"), F.struct(F.col("_limit") / F.col("_weight"), "source_no", "_level"))).over(everything)
    return levels.withColumn("_final", level["_level"]).select(
        "source",
        "source_size",
        "source_no",
        F.when(F.col("_final").isNull(), F.col("_limit"))
        .otherwise(F.least("_limit", F.col("_weight") * F.col("_final")))
        .alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    seed: int = 0,
    weights: Sequence[int] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How often each document enters the mix.

    Each document gets a random key hashed from its identifier and ``seed``.
    Documents of a source are range-partitioned by key into blocks and sorted
    within them; sums over blocks and within a block give the words before
    each document.  Whole epochs take every document; the rest of the target
    is taken in key order and cut at the exact word, so one document of a
    source may count in part.  ``copies`` rounds that one to whole documents.
    Reruns take the same words.

    Rows with NULL source form a source of their own; NULL text has no words.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words,
    repeats counted) and ``copies``, then the columns of ``docs`` named in ``keep``.
    """
    sized = cut_lineage(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", F.lit(seed)).alias("_key"),
            *keep,
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(totals.drop("_rows"), weights, max_epochs)
    sources = targets.join(totals.select(F.col("source").alias("_s"), "_rows"), F.col("source").eqNullSafe(F.col("_s")))
    # The key's upper 53 bits as a fraction: equal parts of it are the blocks' ranges.
    fraction = F.shiftrightunsigned("_key", 11) / F.lit(float(2**53))
    placed = sized.join(
        sources.drop("_s").withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).withColumn("_block", F.floor(fraction * F.ceil(F.col("_rows") / BLOCK_ROWS)))
    earlier = Window.partitionBy("source_no").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed.groupBy("source_no", "_block")
        .agg(F.sum("size").alias("_words"))
        .select("source_no", "_block", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_earlier"))
    )
    in_block = Window.partitionBy("source_no", "_block").orderBy(F.shiftrightunsigned("_key", 11), "_key", "doc_id", "size")
    running = F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.floor(F.col("target") - F.col("_epochs") * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least("size", rest - (F.col("_until") - F.col("size"))))
    return (
        placed.join(blocks, ["source_no", "_block"])
        .withColumn("_until", F.col("_earlier") + running)
        .withColumn("_epochs", epochs)
        .withColumn("_part", part)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("_epochs") + F.col("_part")).alias("taken"),
            (F.col("_epochs") + (2 * F.col("_part") > F.col("size")).cast("int")).cast("int").alias("copies"),
            *keep,
        )
    )


def apply_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mix` says, columns unchanged.

    Rows find their plan by identifier, source and text together; rows equal in
    all three take their plans in turn.  Identifiers may be NULL or repeated.
    """
    match = F.xxhash64("doc_id", "source", "text").alias("_match")
    plans = (
        plan_mix(docs.select("doc_id", "source", "text", match), seed, keep=["_match"])
        .groupBy("_match")
        .agg(F.collect_list("copies").alias("plans"))
    )
    turn = F.row_number().over(Window.partitionBy("_match").orderBy("_match"))
    return (
        docs.select(match, F.struct(*docs.columns).alias("row"))
        .withColumn("turn", turn)
        .join(plans, "_match")
        .select("row", F.element_at("plans", F.col("turn")).alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document of ``documents``."""
    return plan_mix(read_table(spark, folder, "documents")).drop("copies")
