"""Packs tokenized documents into as few sequences of a fixed size as best fit finds.

Only the number of pieces of each length matters for the plan, so best fit runs over
those counts: for each length, longest first, all its pieces are placed at once, in
the open sequences with the least room for them. A plan has a few thousand runs however many
documents there are. Each piece then takes the planned slot of its rank among the
pieces of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.words import rows_per_batch
from pricelens.operators.catalogue import positions
from pricelens.session import ship_package, stored
from pricelens.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1

#: Words whose ids a process keeps at a time; with more, it starts anew. Longer words are not kept.
KEPT_WORDS = 1_000_000
KEPT_CHARS = 64

#: How tokens at the end of a word are marked, and how many new words are encoded as one text.
WORD_END = "</w>"
TOGETHER = 1000


def default_tokenizer() -> str:
    """The tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers, for tokenizers that drop white space.

    Such a tokenizer encodes what stands between spaces on its own, so a word is encoded once.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Which ids end a word.
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def encode_new(self, words: set[str]) -> None:
        """Work out the ids of ``words``, those of plain words without their case and final punctuation."""
        if len(self) > KEPT_WORDS:
            self.clear()
        plain = {w: self.plain(w) for w in words if w not in self}
        new = list({part for parts in plain.values() for part in parts if part not in self})
        letters, others = [w for w in new if w.isalpha()], [w for w in new if not w.isalpha()]
        for i in range(0, len(letters), TOGETHER):
            others += self.encode_together(letters[i : i + TOGETHER])
        for word, encoded in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False), strict=True):
            self[word] = np.array(encoded.ids, "<u4").tobytes()
        for word, parts in plain.items():
            self[word] = b"".join(map(self.__getitem__, parts))

    def encode_together(self, words: list[str]) -> list[str]:
        """Encode words as one text, which takes less time; return them if not each ends exactly once."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words):
            return words
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist(), strict=True):
            self[word] = data[start:end]
            start = end
        return []

    @staticmethod
    def plain(word: str) -> tuple[str, ...]:
        """Parts that have the same ids together as the word and are shared by more words."""
        core, end = (word[:-1], word[-1:]) if word[-1:] in ".,;:!?" and word[-2:-1].isalpha() else (word, "")
        core = core.lower() if core.isascii() and core.isalpha() else core
        return (core, end) if end else (core,)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            try:
                yield b"".join(map(self.__getitem__, words))
            except KeyError:
                self.encode_new(set(words))
                yield b"".join(map(self.__getitem__, words))
                if len(text) > KEPT_CHARS:
                    for word in words:
                        if len(word) > KEPT_CHARS:
                            for part in (word, *self.plain(word)):
                                self.pop(part, None)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The word ids of a tokenizer file, kept by a process for its later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's ids and the end id, in pieces of at most ``size``: where each starts, its length and checksum.

    Null texts are empty: they have the end id only. Ids may be null or repeat; other columns are not
    looked at.
    """
    ship_package(docs.sparkSession)
    rows_per_batch(docs.sparkSession, 1000)
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = word_ids(tokenizer)
        for frame in frames:
            found = []
            for name, ids in zip(frame["id"], own.encode(frame["text"]), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, size)):
                    part = ids[start * 4 : (start + size) * 4]
                    found.append((name, piece, start, len(part) // 4, crc32(part)))
            yield pd.DataFrame(found, columns=["id", "piece", "start", "length", "ids_crc32"])

    # Ids travel as text, so that pandas keeps large ones exact beside null ones.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = texts.mapInPandas(cut, "id string, piece int, start bigint, length bigint, ids_crc32 bigint")
    return pieces.select(F.col("id").cast(id_type).alias(id_col), "piece", "start", "length", "ids_crc32")


def plan_slots(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit, longest first, for ``counts`` pieces of each length.

    Rows of the result: length, rank of the first piece, first sequence, pieces per sequence and the
    first piece's offset. A run's pieces fill one sequence after the other.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    rooms: list[int] = []  # rooms that some open sequences have, ascending
    open_with: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, sequences)
    sequences = 0

    def keep(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in open_with:
                open_with[room] = []
                insort(rooms, room)
            open_with[room].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = open_with[room].pop()
                if not open_with[room]:
                    del open_with[room], rooms[at]
            else:
                room, first, number = size, sequences, -(-left // (size // length))
                sequences += number
            each = min(room // length, left)
            filled = min(left // each, number)
            runs.append((length, rank, first, each, size - room))
            keep(room - each * length, first, filled)
            keep(room, first + filled, number - filled)
            rank, left = rank + filled * each, left - filled * each
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``size``.

    Columns of these names are replaced. ``order`` tells pieces of one length apart, so that they
    can be numbered by many tasks. The plan comes from at most ``size`` counts.
    """
    ship_package(pieces.sparkSession)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_slots(counts, size)
    lengths = sorted(counts)
    before = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)]).tolist(), strict=False))
    starts = np.array([before[n] for n in runs[:, 0].tolist()], np.int64) + runs[:, 1]
    by_start = np.argsort(starts)
    starts, runs = starts[by_start], runs[by_start]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(place: pd.Series) -> pd.DataFrame:
        place = place.to_numpy() - 1
        run = np.searchsorted(starts, place, "right") - 1
        length, _, first, each, offset = runs[run].T
        sequence, within = np.divmod(place - starts[run], each)
        return pd.DataFrame({"sequence_id": first + sequence, "offset": offset + within * length})

    placed = positions(pieces.drop("sequence_id", "offset"), ["length", *order], "_place")
    return placed.withColumn("_slot", slot("_place")).select("*", "_slot.*").drop("_place", "_slot")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their places in sequences of ``size`` tokens."""
    return pack(stored(token_pieces(docs, tokenizer, size)), size)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into sequences."""
    packed = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
