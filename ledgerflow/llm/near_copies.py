"""Groups of near-copies: documents linked by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerflow.llm.common import cut_lineage, free_unused_files, read_table, share_code
from ledgerflow.llm.components import component_stars
from ledgerflow.llm.words import BASE, run_hashes, split_words, word_hashes

SHINGLE = 5
SIMILAR_PERCENT = 80
# A document lies in one region per band: the least shingle under each of some random orders names it.
# Two documents at the threshold share no region with probability (1 - 0.8**rows)**bands, below 1e-8 for both.
# Wide regions (bands, rows) are cheap and find the documents that can have a partner at all.
WIDE = (38, 4)
# Narrow ones hold few documents that only have a passage in common.
NARROW = (190, 10)
# Outlines are bits that agree in half of the places where documents differ.  Similar documents
# differ in about 154 of 1,536, and in more than this many with probability below 1e-6.
OUTLINE_LONGS, MOST_UNLIKE = 24, 212
# Shingles fall into 64 times so many classes; see ``odd_classes``.
CLASS_LONGS = 8
# Ids pass a filter of one bit each out of this many: 4 MB, whatever the number of ids.
FILTER_BITS = 2**25
# Pivots are tried while more pairs than this many times the documents are undecided.
FEW_PAIRS = 2
# The first attempt takes one in so many regions: members of a large group share many, and a few join most of them.
FIRST_SHARE = 8


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text with A-Z in lower case.

    Fewer than five words count as one shingle; no words give none.
    """
    hashes = word_hashes([word.lower() for word in split_words(text)])
    return np.unique(run_hashes(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def least_shingles(shingles: np.ndarray, orders: int) -> np.ndarray:
    """The least shingle under each of ``orders`` random orders, as its place in that order."""
    factors = np.random.default_rng(11).integers(0, 2**31, orders, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(orders, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 2048):
        np.minimum(least, (factors * values[start : start + 2048]).min(axis=1), out=least)
    return least


def region_keys(least: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """The region of a document in each band."""
    mixers = np.random.default_rng(12).integers(0, 2**62, rows, np.uint64) * np.uint64(2) + np.uint64(1)
    keys = (least.reshape(bands, rows).astype(np.uint64) + np.uint64(1)) * mixers
    combined = (keys ^ (keys >> np.uint64(29))).sum(axis=1, dtype=np.uint64) * np.uint64(BASE)
    return (combined + np.arange(bands, dtype=np.uint64)).view(np.int64)


def outline(least: np.ndarray) -> np.ndarray:
    """One random bit of each of the first least shingles."""
    bits = (least[: 64 * OUTLINE_LONGS].astype(np.uint64) * np.uint64(BASE)) >> np.uint64(63)
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def odd_classes(shingles: np.ndarray) -> np.ndarray:
    """One bit per class of shingles: whether an odd number of them is in the set.

    Each shingle that only one of two sets holds changes one bit, so the sets
    differ in at least as many shingles as bits.
    """
    classes = (shingles >> np.uint64(32)) % np.uint64(64 * CLASS_LONGS)
    odd = np.bincount(classes.astype(np.int64), minlength=64 * CLASS_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similar(common: Column, a: Column, b: Column) -> Column:
    return 100 * common >= SIMILAR_PERCENT * (a + b - common)


def links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a`` > ``b`` whose shingle sets are similar, compared exactly."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(left, "a").join(right, "b").where(similar(common, F.size("_a"), F.size("_b"))).select("a", "b")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """The component of every document in the graph of similar documents.

    Documents with equal shingle sets are one node, so exact copies cost
    nothing.  Nodes lie in regions such that similar ones share a region: wide
    regions first leave out the nodes that are alone in all of theirs, and the
    others are placed in narrow ones.  In every narrow region one pivot is
    compared with the members outside its component: a large group of
    near-copies joins up through a few pivots, and no region is expanded into
    pairs.  A region whose members are all in one component is done.  When few
    undecided pairs remain, all of them are compared.

    NULL texts and texts without words link with nothing.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable.
    """
    spark = docs.sparkSession
    share_code(spark)

    @F.pandas_udf("n_shingles long, set_digest binary, regions array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text)
            regions = region_keys(least_shingles(shingles, math.prod(WIDE)), *WIDE)
            rows.append((len(shingles), xxh3_128_digest(shingles.tobytes()), regions))
        return pd.DataFrame(rows, columns=["n_shingles", "set_digest", "regions"])

    @F.pandas_udf("shingles array<long>, regions array<long>, outline array<long>, odd array<long>")
    def placed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text)
            least = least_shingles(shingles, math.prod(NARROW))
            rows.append((shingles.view(np.int64), region_keys(least, *NARROW), outline(least), odd_classes(shingles)))
        return pd.DataFrame(rows, columns=["shingles", "regions", "outline", "odd"])

    sketched = cut_lineage(docs.select("doc_id", sketch("text").alias("_s")).select("doc_id", "_s.*"))
    nodes = (
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("node"), F.first("regions").alias("regions"))
    )
    accompanied = cut_lineage(shared_regions(nodes).select("node").distinct())
    sketched = cut_lineage(sketched.drop("regions"))
    free_unused_files(spark)
    sets = cut_lineage(
        likely_among(docs.select("doc_id", "text"), accompanied.select(F.col("node").alias("doc_id")))
        .join(accompanied.withColumnRenamed("node", "doc_id"), "doc_id")
        .select("doc_id", placed("text").alias("_p"))
        .select("doc_id", "_p.*")
        .dropDuplicates(["doc_id"])
    )
    free_unused_files(spark)
    members = cut_lineage(shared_regions(sets.select(F.col("doc_id").alias("node"), "regions")).select("region", "node"))
    marks = cut_lineage(sets.select(F.col("doc_id").alias("node"), F.size("shingles").alias("size"), "outline", "odd"))
    stars = connect(members, marks, sets.select("doc_id", "shingles"))
    first = sketched.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("node"))
    component = first.join(stars, first["node"] == stars["a"], "left").select(
        "set_digest", F.coalesce("b", "node").alias("component_id")
    )
    return sketched.join(component, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, and a few others.

    A join after this filter moves only their texts.  The filter's size is
    fixed: the more ids there are, the more other rows pass.
    """
    bit = (F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1).alias("_bit")
    bucket, place = F.bitmap_bucket_number("_bit").alias("_bucket"), F.bitmap_bit_position("_bit")
    marks = ids.select(bit).select("_bit", bucket).repartition("_bucket")
    filters = marks.groupBy("_bucket").agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.substring("_bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))
    passes = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    marked = docs.select("*", bit).select("*", bucket)
    return marked.join(F.broadcast(filters), "_bucket").where(passes).select(docs.columns)


def shared_regions(nodes: DataFrame) -> DataFrame:
    """One row per node and ``region`` for the regions that hold several nodes.

    Near-copies meet in many regions.  Of regions with the same nodes one is
    enough, as it brings the same pairs together.
    """
    # Shuffled once: counting the members and finding them again both read this exchange.
    placed = nodes.withColumn("region", F.explode("regions")).drop("regions").repartition("region")
    held = [F.min("node").alias("_a"), F.max("node").alias("_b"), F.count("node").alias("_n"),
            F.bit_xor(F.xxhash64("node")).alias("_nodes")]
    shared = placed.groupBy("region").agg(*held).where("_a < _b")
    distinct = shared.groupBy("_a", "_b", "_n", "_nodes").agg(F.min("region").alias("region"))
    return placed.join(distinct.select("region"), "region")


def connect(members: DataFrame, marks: DataFrame, sets: DataFrame) -> DataFrame:
    """Link the members of all regions; returns the stars of their components.

    ``marks`` tells of each node what shows, without its shingles, that others are unlike it.
    """
    stars = members.sparkSession.createDataFrame([], "a long, b long")
    places = cut_lineage(members.groupBy("node").agg(F.collect_list("region").alias("regions")))
    attempt, undecided, done = 0, None, False
    while not done:
        free_unused_files(members.sparkSession)
        stars, undecided, done = compare(places, marks, sets, stars, attempt, undecided)
        attempt += 1
    return stars


def can_link() -> str:
    """The condition that the marked nodes ``p`` and ``q`` of a joined row may be similar."""
    sizes_fit = f"100 * least(p.size, q.size) >= {SIMILAR_PERCENT} * greatest(p.size, q.size)"

    def differing(bits: str, longs: int) -> str:
        return " + ".join(f"bit_count(p.{bits}[{i}] ^ q.{bits}[{i}])" for i in range(longs))

    # So many shingles are in one of the sets only, at least; similar sets have few of them for their sizes.
    apart = f"{100 + SIMILAR_PERCENT} * ({differing('odd', CLASS_LONGS)}) <= {100 - SIMILAR_PERCENT} * (p.size + q.size)"
    return f"{sizes_fit} AND {apart} AND {differing('outline', OUTLINE_LONGS)} <= {MOST_UNLIKE}"


def compare(
    places: DataFrame, marks: DataFrame, sets: DataFrame, stars: DataFrame, attempt: int, before: float | None
) -> tuple[DataFrame, float, bool]:
    """Compare the open regions' members with one pivot each, or all of them if few pairs are undecided.

    ``places`` has the regions of each node.  A region's pivot belongs to its
    largest component, so that only the members outside are looked at again.
    ``before`` is the number of undecided pairs of the attempt before; all are
    compared too when an attempt in all regions no longer lowers it much.  Returns the
    new stars, the number of undecided pairs found, and whether nothing is left to do.
    """
    component = F.coalesce("b", "node").alias("component")
    labelled = places.join(stars, places["node"] == stars["a"], "left").select("node", component, "regions")
    placed = labelled.select("node", "component", F.explode("regions").alias("region"))
    # The same order of nodes in all regions, so that regions of one group choose the same pivot.
    order = F.struct(F.xxhash64("node", F.lit(attempt)).alias("_order"), "node")
    parts = placed.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"))
    largest = F.struct((-F.col("n")).alias("_n"), "first", "component")
    open_regions = cut_lineage(
        parts.groupBy("region")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"), F.min(largest).alias("_p"))
        .select("region", "n", ((F.col("n") * F.col("n") - F.col("within")) / 2).alias("pairs"),
                F.col("_p.first.node").alias("pivot"), F.col("_p.component").alias("joined"))
        .where("pairs > 0")
    )
    undecided, held = open_regions.agg(F.sum("pairs"), F.sum("n")).first()
    if not undecided:
        return stars, 0, True
    last = undecided <= FEW_PAIRS * held or (attempt > 1 and before is not None and undecided > 0.9 * before)
    if not last and attempt == 0:
        open_regions = open_regions.where(F.pmod(F.xxhash64("region"), F.lit(FIRST_SHARE)) == 0)
    if last:
        marked = labelled.join(marks, "node").select("component", *marks.columns, F.explode("regions").alias("region"))
        apart = marked.join(open_regions.select("region", "joined"), "region").where("component != joined")
        # Two members outside the largest component meet twice; one of the times counts.
        near = apart.alias("p").join(marked.alias("q"), "region").where(
            f"p.component != q.component AND (q.component = p.joined OR p.node > q.node) AND {can_link()}")
        pairs = near.select(F.greatest("p.node", "q.node").alias("a"), F.least("p.node", "q.node").alias("b")).distinct()
    else:
        outside = placed.join(open_regions, "region").where("component != joined")
        met = outside.select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct()
        # Regions bring the same two nodes together many times; their marks are fetched once.
        pairs = (
            met.join(marks.alias("p"), F.col("a") == F.col("p.node"))
            .join(marks.alias("q"), F.col("b") == F.col("q.node"))
            .where(can_link())
            .select("a", "b")
        )
    return component_stars(cut_lineage(stars.union(links(pairs, sets)))), undecided, last


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; columns unchanged.

    Documents are told apart by id and text together, so ids may be NULL, which
    comes last, or repeated.  Rows with the same id and text stay or go together.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_copy_groups(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    ids = docs.select(key.alias("key"), "doc_id").distinct()
    members = cut_lineage(groups.distinct().join(ids, "key"))
    kept = members.groupBy("component_id").agg(F.min(order)["key"].alias("kept"))
    dropped = members.join(kept, "component_id").where("key != kept").select(F.col("key").alias("_key"))
    return docs.join(dropped, key == F.col("_key"), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies of every document of ``documents``."""
    return near_copy_groups(read_table(spark, folder, "documents"))
