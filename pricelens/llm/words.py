"""Words of many texts at once, as NumPy arrays over an Arrow column's bytes.

Word hashes come from prefix sums of a polynomial over the bytes, so no Python
object is made for a word. Equal words have equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: White space that separates words: space and the ASCII controls from tab to carriage return.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: Bytes of letters and digits; all non-ASCII bytes count as letters.
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


#: The value of each byte in a word's hash: upper case as lower case; 0 where it does not count.
_ALL = np.where(SPACE, np.uint64(0), _VALUES[_LOWER])
_LETTERS = np.where(ALNUM, _ALL, np.uint64(0))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept for the next slice."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        known[0] = 1
        known = _POWERS[int(base)] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def rows_per_batch(spark: SparkSession, rows: int) -> None:
    """Let Python tasks of this session get so many rows at a time, as whole texts are large."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def kept(table: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back; what was shuffled for it is removed at once."""
    spark, name = table.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    usual = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        table.write.option("parquet.block.size", 16 << 20).parquet(path)  # tasks hold a row group of long arrays whole
    finally:
        spark.conf.set(name, usual)
    return spark.read.parquet(path)


@dataclass
class Slice:
    """Some neighbouring texts of a column: rows [first, last) with their bytes."""

    first: int
    last: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # of each text in data, one more at the end


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Slice]:
    """Cut a text column into slices of about ``max_bytes``, whole texts each; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """All words of a slice in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray  # of the slice
    hash: np.ndarray

    def take(self, chosen: np.ndarray) -> Words:
        return Words(self.start[chosen], self.end[chosen], self.row[chosen], self.hash[chosen])


def split_words(part: Slice, letters_only: bool, space: np.ndarray = SPACE) -> Words:
    """White-space separated words, A-Z lower-cased.

    ``space`` tells for each byte whether it separates words. With ``letters_only``, punctuation inside a word does not count and words of
    nothing else are left out.
    """
    data, n = part.data, len(part.data)
    inside = ~space[data]
    edge = np.zeros(n + 1, bool)
    edge[part.offsets] = True
    start = np.flatnonzero(inside & (edge[:n] | np.concatenate([[True], ~inside[:-1]]) if n else inside))
    end = np.flatnonzero(inside & (edge[1:] | np.concatenate([~inside[1:], [True]]) if n else inside)) + 1
    kept = ALNUM[data] if letters_only else inside
    rank = np.zeros(n + 1, np.int32)
    np.cumsum(kept, out=rank[1:])
    total = np.zeros(n + 1, np.uint64)
    values = (_LETTERS if letters_only else _ALL)[data]
    values *= powers(BASE, n + 1)[rank[:n]]
    np.cumsum(values, out=total[1:])
    hashes = mixed((total[end] - total[start]) * powers(INVERSE, n + 1)[rank[start]])
    row = np.searchsorted(part.offsets, start, "right") - 1
    words = Words(start, end, row, hashes)
    return words.take(rank[end] > rank[start]) if letters_only else words


def runs_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, and the first word's index.

    A text with fewer words has one run of all of them.
    """
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    row = np.concatenate([words.row, np.full(size, -1)])
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += np.where(row[i : n + i] == words.row, padded[i : n + i], np.uint64(0)) * factors[i]
    first = np.concatenate([[True], words.row[1:] != words.row[:-1]])
    whole = (row[size - 1 : n + size - 1] == words.row) | first
    at = np.flatnonzero(whole)
    return mixed(total[at]), at
