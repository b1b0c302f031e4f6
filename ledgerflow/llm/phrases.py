"""Collocations: word sequences that occur more often together than their parts suggest.

Phrases are counted in stripes.  A stripe belongs to a prefix and maps each next
word to how often it followed; tasks build the stripes of the text they read,
and adding stripes of the same prefix element by element gives the counts of the
corpus.  A phrase can only reach the least count if its parts do, so pairs are
counted of frequent words only, triples of frequent pairs, and longer phrases of
frequent triples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm import bit_filter
from ledgerflow.llm.common import cut_lineage, read_table, share_code

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
UNKNOWN = "und"
# Lower-cases A-Z and turns every character that ends a piece into a full stop.
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)
END = b"."
# Long texts are read in blocks of about this many bytes, and stripes are handed on after so many words.
BLOCK, CHUNK = 2**20, 2**21
# The next words of a common prefix are dealt to so many slices, which are added up apart: no prefix is one
# task's work.  The empty prefix is followed by the whole vocabulary and is cut finer.
SLICES, VOCABULARY_SLICES = 64, 4096
# A prefix is common if it makes up this share of all words, which at most 1 / COMMON prefixes can.
COMMON = 0.001
# Stripes travel in so many parts.  Each is text with one stripe per line: prefix, next words and their
# counts, divided by tabs and spaces, which words do not contain.
PARTS = 4096
STRIPES = "lang string, length int, part int, stripes string"


class WordIds(dict):
    """Numbers for words in the order of their first use; 0 ends a piece."""

    def __init__(self):
        self[END] = 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def words_and_ends(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text with ``END`` after every piece, in blocks of whole pieces."""
    text = text.translate(NORMAL)
    start = 0
    while start < len(text):
        stop = text.find(END, start + BLOCK) + 1 or len(text)
        yield text[start:stop].replace(END, b" . ").split() + [END]
        start = stop


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, tuple[WordIds, list[np.ndarray]]]]:
    """About ``CHUNK`` words at a time: per language the numbers of its words and the texts in these numbers."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for words in words_and_ends(text.as_py()):
                ids, parts = held.setdefault(lang.as_py(), (WordIds(), []))
                parts.append(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size > CHUNK:
                    yield held
                    held, size = {}, 0
    yield held


def stripes(lang: str, words: pa.Array, at: np.ndarray, counts: np.ndarray, text: np.ndarray,
            hashes: np.ndarray, slices: np.ndarray | int, length: int) -> pa.RecordBatch:
    """Stripes of the distinct phrases of ``length`` words that start ``at`` places of ``text``.

    ``at`` is ordered by prefix; the next words of each are dealt to ``slices``.
    """
    changed = np.zeros(len(at), np.int64)
    for j in range(length - 1):
        changed[1:] |= text[at[1:] + j] != text[at[:-1] + j]
    last = text[at + length - 1]
    part = (hashes[last] % np.asarray(slices, np.uint64)).astype(np.int64)
    key = np.cumsum(changed) * VOCABULARY_SLICES + part
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    start = at[order][first]
    joined = [words.take(pa.array(text[start + j])) for j in range(length - 1)]
    lines = pc.binary_join_element_wise(
        pc.binary_join_element_wise(*joined, " ") if joined else pa.repeat(pa.scalar(""), len(first)),
        join_lists(words.take(pa.array(last[order])), first, " "),
        join_lists(pa.array(counts[order]).cast(pa.string()), first, " "),
        "\t",
    )
    target = (sequence_hash(hashes, text, start, length - 1) + part[order][first].astype(np.uint64)) % np.uint64(PARTS)
    order = np.argsort(target, kind="stable")
    target = target[order].astype(np.int32)
    first = np.flatnonzero(np.diff(target, prepend=-1))
    return pa.record_batch({
        "lang": pa.repeat(pa.scalar(lang, pa.string()), len(first)),
        "length": pa.repeat(pa.scalar(length, pa.int32()), len(first)),
        "part": target[first],
        "stripes": join_lists(lines.take(pa.array(order)), first, "\n"),
    })


def join_lists(values: pa.Array, first: np.ndarray, separator: str) -> pa.Array:
    """The texts that start at the places ``first``, each group joined to one."""
    ends = pa.array(np.append(first, len(values)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, values), separator)


def sequence_hash(hashes: np.ndarray, text: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words of ``text`` from ``start`` on."""
    total = np.zeros(len(start), np.uint64)
    for j in range(length):
        total = (total << np.uint64(1)) ^ hashes[text[start + j]]
    return total


@dataclass
class Frequent:
    """What is known of the phrases of ``length`` words: a filter of the frequent ones and hashes of the common ones."""

    length: int
    likely: np.ndarray
    common: np.ndarray


def language_stripes(lang: str, ids: WordIds, text: np.ndarray, longest: int, parts: Frequent | None) -> Iterator[pa.RecordBatch]:
    """Stripes of single words, or of all longer phrases made of frequent ``parts`` only."""
    seed = xxh64_intdigest(lang.encode(), 42)
    hashes = np.fromiter((xxh64_intdigest(word, seed) for word in ids), np.uint64, len(ids))
    words = pa.array(list(ids), pa.binary()).cast(pa.string())
    if parts is None:
        counts = np.bincount(text, minlength=len(ids))[1:]
        if len(counts):
            zero = pa.array([0], pa.int32())
            yield pa.record_batch({"lang": [lang], "length": zero, "part": zero, "stripes": [f"\t\t{counts.sum()}"]})
            places = np.arange(1, len(ids))
            yield stripes(lang, words, places - 1, counts, places, hashes, VOCABULARY_SLICES, 1)
        return
    text = np.append(text, np.zeros(longest, np.int64))
    known = parts.length
    good = text > 0
    for j in range(1, known):
        good[:-j] &= text[j:] > 0
    at = np.flatnonzero(good)
    good[at] = bit_filter.among(sequence_hash(hashes, text, at, known), parts.likely)
    at = np.flatnonzero(good)
    phrase = text[at]
    for length in range(2, longest + 1):
        if length > known:
            stay = good[at + length - known]
            at, phrase = at[stay], phrase[stay]
        distinct, first, phrase, counts = np.unique(
            phrase << 32 | text[at + length - 1], return_index=True, return_inverse=True, return_counts=True
        )
        if length > known and len(distinct):
            slices = np.where(np.isin(sequence_hash(hashes, text, at[first], known), parts.common), SLICES, 1)
            yield stripes(lang, words, at[first], counts, text, hashes, slices, length)


def count_phrases(texts: DataFrame, longest: int, parts: Frequent | None, least: int) -> DataFrame:
    """Single words, or longer phrases of up to ``longest`` words made of frequent ``parts``, that occur ``least`` times.

    ``texts`` has ``lang`` and ``text`` (bytes).  Returns ``lang``, ``length``,
    ``phrase``, its ``prefix`` without the last ``word``, and ``f``; length 0
    stands for all words of a language.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for lang, (ids, texts_of_lang) in chunk.items():
                yield from language_stripes(lang, ids, np.concatenate(texts_of_lang), longest, parts)

    keys = ["lang", "length", "part"]
    entries = """flatten(transform(transform(split(stripes, '\\n'), line -> split(line, '\\t')), stripe ->
        transform(arrays_zip(split(stripe[1], ' '), split(stripe[2], ' ')),
        next -> struct(stripe[0] AS prefix, next.`0` AS word, CAST(next.`1` AS BIGINT) AS n))))"""
    return (
        texts.mapInArrow(build, STRIPES)
        .repartition(*keys)
        .select(*keys, F.explode(F.expr(entries)).alias("_e"))
        .groupBy(*keys, "_e.prefix", "_e.word")
        .agg(F.sum("_e.n").alias("f"))
        .where(F.col("f") >= least)
        .drop("part")
        .withColumn("phrase", F.when(F.col("length") > 1, F.concat_ws(" ", "prefix", "word")).otherwise(F.col("word")))
    )


def frequent_parts(counted: DataFrame, length: int, total: int) -> Frequent:
    """The phrases of ``length`` words in ``counted``, in a form that tasks can hold whatever their number."""
    hashes = F.lit(0).cast("long")
    for word in range(length):
        hashes = F.shiftleft(hashes, 1).bitwiseXOR(F.xxhash64("lang", F.split("phrase", " ")[word]))
    rows = counted.where(F.col("length") == length).select(hashes.alias("hash"), "f")
    common = rows.where(F.col("f") >= COMMON * total).select("hash").collect()
    likely = bit_filter.to_array(bit_filter.mark(rows.select("hash")))
    return Frequent(length, likely, np.array([row["hash"] for row in common], np.int64).view(np.uint64))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The best phrases of two to five words of each language.

    A-Z count as lower case; phrases do not cross ``. , ; : ! ?`` or line
    ends.  A phrase of ``a`` >= ``least`` occurrences is cut where the two parts
    (``l`` and ``r`` occurrences) predict it best: ``score`` is the least
    1000 * a * n / (l * r), rounded down, ``n`` being all words of the language;
    ties go to the shortest first part.  Phrases that never occur outside one
    longer phrase of up to five words are left out.

    NULL languages count as ``und``, NULL texts as empty; repeated rows count
    each time.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``, at most ``best`` rows per language; ties in rank go
    to the larger ``a``, then to the smaller phrase by its bytes.
    """
    share_code(docs.sparkSession)
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    counted = cut_lineage(count_phrases(texts, 1, None, least))
    total = counted.where("length = 0").agg(F.sum("f")).first()[0] or 0
    parts = frequent_parts(counted, 1, total)
    for longest in (2, 3, LONGEST):
        longer = cut_lineage(count_phrases(texts, longest, parts, least))
        parts = frequent_parts(longer, longest, total) if longest < LONGEST else None
        counted = counted.union(longer)
    return rank_phrases(counted, best)


def rank_phrases(counted: DataFrame, best: int) -> DataFrame:
    """Score the frequent phrases of ``count_phrases`` and keep the best of each language."""
    # A longer phrase that holds this one as often as it occurs has an extension by one word that does too.
    tail = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    within = (
        counted.where("length > 2")
        .select("lang", F.explode(F.array("prefix", tail)).alias("phrase"), F.col("f").alias("around"))
        .groupBy("lang", "phrase")
        .agg(F.max("around").alias("around"))
    )
    own = counted.where("length > 1").join(within, ["lang", "phrase"], "left").where("around IS NULL OR around < f")
    cuts = own.select(
        "lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("_w"),
        F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"),
    ).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("_w", F.lit(1), F.col("cut")), " ").alias("_first"),
        F.array_join(F.slice("_w", F.col("cut") + 1, F.size("_w")), " ").alias("_rest"),
    )
    known = counted.where("length > 0")
    total = counted.where("length = 0").select("lang", F.col("f").alias("n"))
    score = F.expr("CAST(a * 1000 AS DECIMAL(19,0)) * CAST(n AS DECIMAL(18,0)) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("_first"), F.col("f").alias("l")), ["lang", "_first"])
        .join(known.select("lang", F.col("phrase").alias("_rest"), F.col("f").alias("r")), ["lang", "_rest"])
        .join(total, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_c"))
        .select("lang", "phrase", "a", "_c.l", "_c.r", "n", "_c.score")
    )
    order = "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"
    ranked = scored.withColumn("rank", F.expr(order).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
