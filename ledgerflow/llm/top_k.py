"""Exact top-k search by inner product."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut_lineage, read_table, share_code

K = 10
SCALE = 1024
QUERY_EVERY = 100
# Parts a vector is cut into; each part gives one sorted list of partial scores per query.
LISTS = 4
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component x as floor(scale * x); NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_of_lists(partial: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best candidates of one query by the sum of their partial scores, ties to smaller ids.

    ``partial`` has one row per list.  All lists are read from the top to the
    same depth.  A candidate's score lies between bounds: a part not read yet
    is at most the list's last value read and at least its smallest.  Reading
    stops when at most a few candidates' upper bounds reach the k-th best lower
    bound; their scores are then resolved exactly.  Returns ids and scores.
    """
    others = ids != own
    partial, ids = partial[:, others], ids[others]
    n = len(ids)
    if n > k:
        descending = -np.sort(-partial, axis=1)
        smallest = descending[:, -1:]
        depth = min(n, 16 * k)
        while True:
            frontier = descending[:, depth - 1 : depth]
            lower = np.where(partial >= frontier, partial, smallest).sum(axis=0)
            upper = np.maximum(partial, frontier).sum(axis=0)
            possible = np.flatnonzero(upper >= np.partition(lower, n - k)[n - k])
            if depth == n or len(possible) <= 4 * k:
                break
            depth = min(n, 4 * depth)
        partial, ids = partial[:, possible], ids[possible]
    scores = partial.sum(axis=0)
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers); rows
    with a NULL id or vector take no part, and only vectors of equal length are
    compared.  Queries and candidates meet block by block, so a task holds one
    block of each however large the table is; the best of all blocks are ranked
    per query.  Scores are exact up to 2**53.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a query
    with fewer than ``k`` others returns all of them.
    """
    share_code(vectors.sparkSession)
    rows = cut_lineage(
        vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
            "vec_id", "vector", F.size("vector").alias("length"), F.coalesce(is_query, F.lit(False)).alias("is_query")
        )
    )
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    query_blocks, candidate_blocks = -(-asked // QUERY_BLOCK), -(-n // CANDIDATE_BLOCK)
    if not asked:
        query_blocks = candidate_blocks = 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    queries = dealt(rows.where("is_query"), "query_block", query_blocks, "candidate_block", candidate_blocks)
    candidates = dealt(rows, "candidate_block", candidate_blocks, "query_block", query_blocks)
    keys = ["length", "query_block", "candidate_block"]

    def compare(asking: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(given):
            ids = given["vec_id"].to_numpy()
            matrix = np.array(given["vector"].tolist(), float).reshape(len(ids), -1)
            parts = np.array_split(np.arange(matrix.shape[1]), LISTS)
            for own, vector in zip(asking["vec_id"], asking["vector"]):
                query = np.asarray(vector, float)
                partial = np.array([matrix[:, part] @ query[part] for part in parts])
                best, scores = best_of_lists(partial, ids, own, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": best, "score": scores.astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    pairs = (
        queries.select(*keys, "vec_id", "vector")
        .groupBy(*keys)
        .cogroup(candidates.select(*keys, "vec_id", "vector").groupBy(*keys))
        .applyInPandas(compare, "query_id long, vec_id long, score long")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among ``embeddings`` of every hundredth vector."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return search(rows, F.col("vec_id") % QUERY_EVERY == 0)
