"""Counts unigram tokens without producing them.

An Aho-Corasick automaton over the vocabulary enumerates all pieces that end at
each character of a word. Dynamic programming carries the best score and the number
of pieces of the path that reaches it; no path is kept. Ties are broken as unigram
tokenizers do: the first path to reach a score keeps it, which is the one whose last piece is
longest. Characters that no piece covers count as their UTF-8 bytes.

Words with the spaces before them are independent, as no piece goes on from a word to
the next space, so each task counts a repeated word once. Some pieces are several spaces.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import ship_package
from pricelens.sources.tables import read_table

SPACE = "▁"  # stands for a space in the vocabulary
WORD = re.compile(" +[^ ]*")
UNKNOWN_PENALTY = 10.0
#: Words whose counts a process keeps at a time; with more, it starts anew.
KEPT_WORDS = 500_000
KEPT_CHARS = 64


def default_vocabulary() -> str:
    """The vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pieces(path: str) -> list[tuple[str, float]]:
    """Ordinary pieces of a vocabulary file with their log probabilities.

    The file lists pieces from frequent to rare without probabilities; by Zipf's law
    the piece of rank r has a probability in proportion to 1 / r.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = math.log(sum(1 / r for r in range(1, len(usual) + 1)))
    return [(model.id_to_piece(i), -math.log(r) - total) for r, i in enumerate(usual, 1)]


class Counter(dict):
    """Token counts of words with the spaces before them, worked out when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        count = self.count_word(word.replace(" ", SPACE))
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count

    def count_word(self, word: str) -> int:
        """Pieces on the best path through a word."""
        worst = -math.inf
        best, count = [0.0] + [worst] * len(word), [0] * (len(word) + 1)
        covered = 0  # characters whose unknown arc has been dealt with

        def unknown(until: int) -> None:
            # No piece ends here, so the character stands alone.
            for end in range(covered + 1, until):
                best[end] = best[end - 1] + self.unknown
                count[end] = count[end - 1] + len(word[end - 1].encode())

        single = True
        for last, (size, score) in self.automaton.iter(word):
            end = last + 1
            if end > covered:
                if not single:
                    self.alone(word, covered, best, count)
                unknown(end)
                covered, single = end, False
            reached = best[end - size] + score
            if reached > best[end]:
                best[end], count[end] = reached, count[end - size] + 1
            single = single or size == 1
        if not single:
            self.alone(word, covered, best, count)
        unknown(len(word) + 1)
        return count[-1]

    def alone(self, word: str, end: int, best: list[float], count: list[int]) -> None:
        """Let the character before ``end``, which is no piece by itself, count as unknown if that is better."""
        reached = best[end - 1] + self.unknown
        if reached > best[end]:
            best[end], count[end] = reached, count[end - 1] + len(word[end - 1].encode())

    def count_text(self, text: str) -> int:
        """Tokens of a text; the first word gets a space before it if it has none."""
        text = text.replace(SPACE, " ")
        return sum(map(self.__getitem__, WORD.findall(text if text.startswith(" ") else f" {text}"))) if text else 0


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The counter of a vocabulary file, built once per process."""
    return Counter(pieces(path))


def with_token_counts(docs: DataFrame, vocabulary: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of unigram tokens of each text; 0 for null and empty ones."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = counter(vocabulary)
        for texts in batches:
            yield pd.Series([own.count_text(t or "") for t in texts], dtype="int64")

    return docs.withColumn(name, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, default_vocabulary()).select("doc_id", "n_tokens")
