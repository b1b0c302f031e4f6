"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import os
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.common import read_table, share_code

PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Counted words a Python worker remembers before it starts afresh.
REMEMBERED = 500_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores; the best segmentation has the highest sum.

    Characters outside the vocabulary score below every piece and count as
    their UTF-8 bytes.
    """

    pieces: tuple[tuple[str, float], ...]

    @classmethod
    def from_file(cls, path: str) -> UnigramVocabulary:
        """The pieces and scores of a SentencePiece file."""
        model = SentencePieceProcessor(model_file=path)
        return cls(tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())))


class WordCounts(dict):
    """The number of pieces of each word, counted on first access."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.vocabulary = vocabulary
        self.unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        """Viterbi over the vocabulary's matches, carrying only score and count.

        Matches that end at one place come longest first, and a later one
        replaces an earlier one only if it scores higher: of equal paths, the
        one with the longest last piece wins.
        """
        if len(self) > REMEMBERED:
            self.clear()
        text = SPACE + word
        scores, counts = [0.0], [0]
        known_until = 0

        def pass_over(end: int) -> None:
            """Cover the characters up to ``end`` that end no match."""
            for at in range(len(scores), end):
                scores.append(scores[-1] + self.unknown)
                counts.append(counts[-1] + len(text[at - 1].encode("utf-8", "surrogatepass")))

        best, count, single = None, 0, False
        for last, (length, score) in self.automaton.iter(text):
            end = last + 1
            if end != known_until:
                if known_until:
                    self.close(text, scores, counts, best, count, single)
                pass_over(end)
                known_until, best, single = end, None, False
            path = scores[end - length] + score
            if best is None or path > best:
                best, count = path, counts[end - length] + 1
            single = single or length == 1
        if known_until:
            self.close(text, scores, counts, best, count, single)
        pass_over(len(text) + 1)
        self[word] = counts[-1]
        return counts[-1]

    def close(self, text: str, scores: list, counts: list, best: float, count: int, single: bool) -> None:
        """Settle the best path to the next place; a lone unknown character may still beat the matches."""
        if not single and scores[-1] + self.unknown > best:
            best = scores[-1] + self.unknown
            count = counts[-1] + len(text[len(scores) - 1].encode("utf-8", "surrogatepass"))
        scores.append(best)
        counts.append(count)


_COUNTS: list[WordCounts] = []


def word_counts(vocabulary: UnigramVocabulary) -> WordCounts:
    """This process's counts for ``vocabulary``; only the last vocabulary used is kept."""
    if not _COUNTS or _COUNTS[0].vocabulary != vocabulary:
        _COUNTS[:] = [WordCounts(vocabulary)]
    return _COUNTS[0]


def count_pieces(text: str, counts: WordCounts) -> int:
    """Pieces of a text.  Every word takes the space before it; the first one gets a space if it has none.

    The vocabulary's mark for a space means the same as a space.
    """
    words = text.replace(SPACE, " ").removeprefix(" ").split(" ") if text else []
    return sum(map(counts.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; NULL and empty texts have none."""

    share_code(docs.sparkSession)
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = word_counts(vocabulary)
        return pd.Series([count_pieces(text or "", counts) for text in texts], dtype="int64")

    return docs.select("doc_id", count("text").alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of ``documents`` under the SentencePiece file in TOKENIZER_DIR."""
    vocabulary = UnigramVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)
