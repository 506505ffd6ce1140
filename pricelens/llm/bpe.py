"""Byte-level BPE encoding and decoding of whole texts.

Short texts are encoded where they lie. Longer ones are cut into pieces that
Spark spreads over tasks. Cuts between two pre-tokens never change a token, so
those pieces are simply put one after the other. A single pre-token longer
than a piece (no space, digit or punctuation to cut at) is cut anywhere, its
parts are encoded in parallel, and the parts are joined pairwise as a tree: a
window of tokens around the join is encoded again and grows on both sides until
its first and last tokens are the ones already there. A BPE sequence is right
exactly if every two neighbouring tokens are what their joined bytes encode to,
so the joined sequence then equals the encoding of the whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import rows_per_batch
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

#: How byte-level BPE splits a text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts longer than this are spread over tasks, in pieces of about this size.
PIECE_CHARS = 32_768

WHOLE, PART = 0, 1  # kinds of pieces: any text, or part of one long pre-token


def default_tokenizer() -> str:
    """The tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """A byte-level BPE vocabulary read from a tokenizer JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = _byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.tokens = {i: token.encode() for token, i in special.items()} | {
            i: bytes(symbols[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in special
        }

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The merge tables; processes that only decode never build them."""
        ranks = {token: i for i, token in self.tokens.items() if i not in self.special.values()}
        return tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the vocabulary's special strings become their own ids."""
        if any(s in text for s in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def encode_part(self, part: bytes) -> list[int]:
        """Token ids of bytes that lie within one pre-token."""
        return self.encoding._encode_single_piece(part) if part else []

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring parts of one pre-token, from theirs."""
        if not left or not right:
            return left + right
        size = 1
        while True:
            a, b = left[-size:], right[:size]
            again = self.encode_part(self.decode_bytes(a + b))
            left_agrees = len(a) == len(left) or again[0] == a[0]
            right_agrees = len(b) == len(right) or again[-1] == b[-1]
            if left_agrees and right_agrees and (len(again) > 1 or size >= max(len(left), len(right))):
                return left[: len(left) - len(a)] + again + right[len(b) :]
            size *= 2

    def join_all(self, parts: list[list[int]]) -> list[int]:
        """Join the encodings of consecutive parts pairwise, level by level."""
        while len(parts) > 1:
            pairs = [self.join(*parts[i : i + 2]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0] if parts else []


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The codec of a tokenizer file, loaded once per process."""
    return Codec(path)


def cut(text: str, special: tuple[str, ...], size: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of a text of about ``size`` characters, as (kind, UTF-8 bytes).

    WHOLE pieces end where a pre-token ends. A pre-token of more than ``size``
    characters becomes a run of PART pieces; an empty PART ends the run.
    """
    stops = regex.compile("|".join([*map(regex.escape, special), PRE_TOKEN]) if special else PRE_TOKEN)
    start = end = 0
    for token in stops.finditer(text):
        if token.end() - token.start() > size:
            if token.start() > start:
                yield WHOLE, text[start : token.start()].encode()
            whole = token.group().encode()
            for i in range(0, len(whole), size):
                yield PART, whole[i : i + size]
            yield PART, b""
            start = token.end()
        elif token.end() - start >= size:
            yield WHOLE, text[start : token.end()].encode()
            start = token.end()
        end = token.end()
    if end > start:
        yield WHOLE, text[start:end].encode()


def encode_texts(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Token ids of every text: (id, ids array<int>), one row per input row.

    A null text counts as empty and has no tokens. Ids may be null or repeat.
    Other columns of ``docs`` are not looked at.
    """
    ship_package(docs.sparkSession)
    rows_per_batch(docs.sparkSession, 1000)
    id_type = docs.schema[id_col].dataType
    # As text, so that pandas keeps large ids exact beside null ones.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode_short(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(tokenizer)
        for frame in frames:
            for i in range(0, len(frame), 500):
                rows = frame.iloc[i : i + 500]
                yield pd.DataFrame({"id": rows["id"], "ids": [own.encode(t) for t in rows["text"]]})

    def cut_long(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        special = tuple(codec(tokenizer).special)
        for frame in frames:
            for row in frame.itertuples():
                pieces = list(cut(row.text, special, piece_chars))
                yield pd.DataFrame(
                    {"id": row.id, "text_hash": row.text_hash, "place": range(len(pieces)),
                     "kind": [k for k, _ in pieces], "piece": [p for _, p in pieces]}
                )

    def encode_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(tokenizer)
        for frame in frames:
            ids = [
                own.encode_part(p) if k == PART else own.encode(p.decode())
                for k, p in zip(frame["kind"], frame["piece"], strict=True)
            ]
            yield frame[["id", "text_hash", "place", "kind"]].assign(ids=ids)

    def put_together(pieces: pd.DataFrame) -> pd.DataFrame:
        own = codec(tokenizer)
        pieces = pieces.sort_values("place")
        copies = int((pieces["place"] == 0).sum())
        pieces = pieces.drop_duplicates("place")
        ids: list[int] = []
        run: list[list[int]] = []
        for kind, piece in zip(pieces["kind"], pieces["ids"], strict=True):
            if kind == WHOLE:
                ids.extend(piece.tolist())
            elif len(piece):
                run.append(piece.tolist())
            else:
                ids.extend(own.join_all(run))
                run = []
        return pd.DataFrame({"id": [pieces["id"].iloc[0]] * copies, "ids": [ids] * copies})

    result = "id string, ids array<int>"
    short = texts.where(F.length("text") <= piece_chars).mapInPandas(encode_short, result)
    key = "id string, text_hash bigint, place int, kind int"
    long = (
        texts.where(F.length("text") > piece_chars)
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInPandas(cut_long, f"{key}, piece binary")
        .repartition(F.xxhash64("id", "text_hash", "place"))
        .mapInPandas(encode_pieces, f"{key}, ids array<int>")
        .groupBy("id", "text_hash")
        .applyInPandas(put_together, result)
    )
    return short.unionByName(long).select(F.col("id").cast(id_type).alias(id_col), "ids")


def decode_tokens(tokens: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids (null ids: empty text).

    Special tokens are kept. Bytes that are not UTF-8 become replacement characters.
    """
    ship_package(tokens.sparkSession)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(tokenizer)
        for ids in batches:
            yield pd.Series(
                ["" if x is None else own.decode_bytes(x.tolist()).decode("utf-8", "replace") for x in ids], dtype=object
            )

    return tokens.withColumn("decoded", decoded(F.col(ids_col)))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; counts and digests of ids and decoded text."""
    tokenizer = default_tokenizer()
    tokens = decode_tokens(encode_texts(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as a model reads them: doc_id, text (decoded from the ids), n_tokens, ids."""
    tokenizer = default_tokenizer()
    tokens = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    return tokens.select("doc_id", F.col("decoded").alias("text"), F.size("ids").cast("long").alias("n_tokens"), "ids")
