"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, share_code

DIMENSIONS = 512
# a-z have classes of their own; all other letters share the rest by code point.
CLASSES = 128
UNKNOWN = "und"
# Documents per language a model learns from, on average; rarer languages give all they have.
SAMPLE_PER_LANGUAGE = 4000
# Characters turned into vectors at once, which bounds a task's memory.
STRETCH = 1_000_000


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """The class of every code point; 0 for all that are no letters."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    classes = np.where(letters, 27 + points % (CLASSES - 27), 0)
    classes[97:123] = np.arange(1, 27)
    return classes.astype(np.int32)


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, ...]:
    """Random vectors of +1 and -1 by letter class, permuted for each place in an n-gram."""
    signs = np.random.default_rng(7).integers(0, 2, (CLASSES, DIMENSIONS)).astype(np.float32) * 2 - 1
    return tuple(np.roll(signs, place, axis=1) for place in range(3))


def bundle(texts: list[str]) -> np.ndarray:
    """The sum of the n-gram vectors of each text: letters by threes, other runs as one space."""
    points = np.frombuffer(" ".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])[: len(points)]
    classes = letter_classes()[points]
    kept = (classes > 0) | (np.r_[0, classes[:-1]] > 0)
    classes, owner = classes[kept], owner[kept]
    if len(classes) < 3:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    grams = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
    inside = owner[:-2] == owner[2:]
    grams, owner = grams[inside], owner[:-2][inside]
    present = np.flatnonzero(np.bincount(grams, minlength=CLASSES**3))
    column = np.zeros(CLASSES**3, np.int32)
    column[present] = np.arange(len(present))
    first, second, third = letter_vectors()
    bound = first[present // CLASSES**2] * second[present // CLASSES % CLASSES] * third[present % CLASSES]
    counts = np.bincount(owner * len(present) + column[grams], minlength=len(texts) * len(present))
    return counts.reshape(len(texts), -1).astype(np.float32) @ bound


def text_vectors(texts: pd.Series) -> np.ndarray:
    """One vector of length 1 per text; all zero for NULL and for texts without n-grams of letters.

    Long texts are read in stretches whose vectors are added up.
    """
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    owners: list[int] = []
    parts: list[str] = []
    size = 0

    def flush() -> None:
        np.add.at(vectors, owners, bundle(parts))
        owners.clear()
        parts.clear()

    for i, text in enumerate(texts):
        text = f" {text.lower()} " if text else ""
        for start in range(0, len(text), STRETCH):
            part = text[start : start + STRETCH]
            if parts and (size + len(part) > STRETCH or len(parts) >= 256):
                flush()
                size = 0
            owners.append(i)
            parts.append(part)
            size += len(part)
    if parts:
        flush()
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


@dataclass
class LanguageModel:
    """One prototype vector of length 1 per learned language."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: Column) -> Column:
        """Struct of ``lang_pred`` and ``score``, the cosine with that language's prototype cut to 0..1.

        NULL and texts without letters are ``und`` with score 0.
        """

        @F.pandas_udf("lang_pred string, score double")
        def nearest(texts: pd.Series) -> pd.DataFrame:
            has_letter = np.array([bool(t) and (t.isalpha() or any(map(str.isalpha, t))) for t in texts], bool)
            if not self.languages:
                return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
            cosines = text_vectors(texts) @ self.prototypes.T
            best = cosines.argmax(axis=1)
            score = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(float)
            return pd.DataFrame(
                {
                    "lang_pred": np.where(has_letter, np.array(self.languages, object)[best], UNKNOWN),
                    "score": np.where(has_letter, score, 0.0),
                }
            )

        return nearest(text)


def learn(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn prototypes from ``text`` and non-NULL ``lang``.

    Each language gives about ``sample_per_language`` documents, chosen by a
    hash of their identifiers; their vectors are added per task and language.
    """
    share_code(labelled.sparkSession)
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(draw < F.element_at(shares, F.col("lang"))).select("lang", "text").repartition(24)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = text_vectors(batch["text"])
            for lang, rows in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + vectors[rows].sum(axis=0)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": [v.astype(float) for v in sums.values()]})

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInPandas(add_up, "lang string, total array<double>").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.array(row["total"])
    languages = sorted(lang for lang, total in totals.items() if np.linalg.norm(total) > 0)
    prototypes = [totals[lang] / np.linalg.norm(totals[lang]) for lang in languages]
    return LanguageModel(languages, np.array(prototypes, np.float32).reshape(-1, DIMENSIONS))


def held_out(identifier: Column) -> Column:
    """Whether a document belongs to the fifth kept from learning."""
    return F.coalesce(F.crc32(identifier.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every text after learning from the documents not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("_p")
    ).select("doc_id", "held_out", "_p.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of ``documents``."""
    return predict_languages(read_table(spark, folder, "documents"))
