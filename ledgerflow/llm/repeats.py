"""Removal of passages that an earlier document already has."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut_lineage, read_table, share_code
from ledgerflow.llm.words import run_hashes, split_words, word_hashes

# Passages of this many words or more are removed.
LENGTH = 50
# Anchors are runs of this many words.
ANCHOR = 10


def window_anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, where its anchor starts.

    The anchor is the window's run of words with the smallest hash, the first
    one on ties: equal windows have equal anchors at the same place in them.
    """
    if len(hashes) < length:
        return np.zeros(0, np.int64)
    runs = run_hashes(hashes, ANCHOR)
    inside = np.lib.stride_tricks.sliding_window_view(runs, length - ANCHOR + 1)
    return inside.argmin(axis=1) + np.arange(len(inside))


def kept_digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also stand in a document with a smaller id.

    Seed: every window of words has one anchor, and documents are joined on
    anchors that several of them have.  Extend: the windows around a shared
    anchor, on both sides of it, are compared by their whole word sequence;
    neighbouring windows found in an earlier document add up to the longest
    repeat.  A text whose words all equal an earlier document's is decided at
    once and takes no part, so exact copies cost nothing more.  For each
    sequence only its smallest document is kept, never pairs of documents.

    Windows are judged on the input.  NULL texts have no words; a NULL id never
    counts as earlier.  Rows sharing an id are judged alike.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (NULL if
    nothing was removed) and ``kept_sha256`` of the kept words joined by spaces.
    """
    share_code(docs.sparkSession)

    @F.pandas_udf("n_words long, all_sha256 string, anchors array<long>")
    def seeds(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            hashes = word_hashes(words)
            starts = np.unique(window_anchors(hashes, length))
            rows.append((len(words), kept_digest(words), run_hashes(hashes, ANCHOR)[starts].view(np.int64)))
        return pd.DataFrame(rows, columns=["n_words", "all_sha256", "anchors"])

    @F.pandas_udf("array<long>")
    def windows(texts: pd.Series, shared: pd.Series) -> pd.Series:
        found = []
        for text, anchors in zip(texts, shared):
            hashes = word_hashes(split_words(text))
            chosen = run_hashes(hashes, ANCHOR)[window_anchors(hashes, length)].view(np.int64)
            found.append(np.unique(run_hashes(hashes, length)[np.isin(chosen, anchors)].view(np.int64)))
        return pd.Series(found, dtype=object)

    @F.pandas_udf("n_removed long, kept_text string, kept_sha256 string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, sequences in zip(texts, repeated):
            words = split_words(text)
            starts = np.flatnonzero(np.isin(run_hashes(word_hashes(words), length).view(np.int64), sequences))
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            text = b" ".join(kept).decode("utf-8", "surrogatepass")
            rows.append((len(words) - len(kept), text, kept_digest(kept)))
        return pd.DataFrame(rows, columns=["n_removed", "kept_text", "kept_sha256"])

    seeded = cut_lineage(docs.select("doc_id", seeds("text").alias("_s")).select("doc_id", "_s.*"))
    firsts = (
        seeded.where(F.col("n_words") >= length)
        .groupBy("all_sha256")
        .agg(F.min("doc_id").alias("_first"), F.min_by("anchors", "doc_id").alias("anchors"))
    )
    anchored = firsts.select(F.col("_first").alias("doc_id"), F.explode("anchors").alias("anchor"))
    shared = anchored.groupBy("anchor").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b")).where("_a < _b")
    seeded_docs = (
        anchored.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("_shared"))
    )
    candidates = cut_lineage(
        docs.select("doc_id", "text")
        .join(seeded_docs, "doc_id")
        .select("doc_id", F.explode(windows("text", "_shared")).alias("sequence"))
    )
    earliest = candidates.groupBy("sequence").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b")).where("_a < _b")
    repeated = (
        candidates.join(earliest, "sequence")
        .where("_a < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("sequence").alias("_repeated"))
    )
    removed = (
        docs.select("doc_id", "text")
        .join(repeated, "doc_id")
        .select("doc_id", cut("text", "_repeated").alias("_c"))
        .select("doc_id", "_c.*")
        .dropDuplicates(["doc_id"])
    )
    copy = (F.col("n_words") >= length) & (F.col("_first") < F.col("doc_id"))
    return (
        seeded.drop("anchors")
        .join(firsts.select("all_sha256", "_first"), "all_sha256", "left")
        .join(removed, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
            F.when(copy, F.lit(hashlib.sha256(b"").hexdigest()))
            .otherwise(F.coalesce("kept_sha256", "all_sha256"))
            .alias("kept_sha256"),
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``documents`` without repeated passages."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept_text")
