"""Finds benchmark items in texts, also when their numbers, names and units were changed.

Numbers, names and units become typed placeholders. Windows of eight words of the
resulting templates are hash-joined with those of the benchmark. Windows that
match at the same distance form an alignment, and what fills its placeholders must
fit together: one value of the item always stands for one value in the text. So
an exact passage and a re-parameterised question both count, and a chance match
of common phrases does not. A text holds an item if enough of the item's windows
are found in it.

A capitalised word is a name. At the start of a sentence it is one unless it is a word of
the benchmark that also occurs in lower case, in the benchmark or in any text. Words that
the benchmark lacks need no such test, as they can match nothing but a name.

Windows that no benchmark item can have are left out before the join by a bitmap
of fixed size over the benchmark's window hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import Slice, Words, runs_of, slices, split_words
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

WINDOW_WORDS = 8
#: Items with fewer words name nothing in particular and are not searched.
LEAST_WORDS = 5
#: Share of an item's windows that a text must hold.
SHARE = 0.5
#: Size of the bitmap, 2 MB.
BITS = 24

UNITS = (
    "mm cm m km inch inches feet foot yards miles mg g kg lb lbs pounds ounces tons ml l litres liters gallons "
    "seconds minutes hours days weeks months years percent dollars euros cents kmh mph degrees watts volts bytes kb mb gb"
).split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def _unit_hashes() -> np.ndarray:
    part = next(slices(pa.array([" ".join(UNITS)])))
    return np.sort(split_words(part, letters_only=True).hash)


UNIT_HASHES = _unit_hashes()


def template(part: Slice, words: Words, common: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words with placeholders for numbers, names and units; which words were replaced.

    ``common``: hashes of words that are no names at the start of a sentence.
    """
    data, start, end = part.data, words.start, words.end
    if not len(start):
        return words, np.zeros(0, bool)
    first, second = data[start], data[np.minimum(start + 1, len(data) - 1)]
    # A sign, bracket or currency symbol may stand before a number.
    number = ((first >= 48) & (first <= 57)) | ((first < 48) & (second >= 48) & (second <= 57) & (end - start > 1))
    inner = np.zeros(len(start), bool)  # not at the start of a sentence or line
    inner[1:] = (words.row[1:] == words.row[:-1]) & ~np.isin(data[end[:-1] - 1], list(b'.!?:;|"')) & (data[start[1:] - 1] == 32)
    name = (first >= 65) & (first <= 90) & (second >= 97) & (end - start > 1)
    opening = np.flatnonzero(name & ~inner)
    name[opening] = ~np.isin(words.hash[opening], common)
    unit = np.zeros(len(start), bool)
    after = np.flatnonzero(number[:-1] & (words.row[1:] == words.row[:-1])) + 1
    unit[after] = np.isin(words.hash[after], UNIT_HASHES)
    hashes = words.hash.copy()
    for mask, mark in ((name, NAME), (unit, UNIT), (number, NUMBER)):
        hashes[mask] = mark
    return Words(start, end, words.row, hashes), number | name | unit


def vocabulary(texts: DataFrame, lower: bool, among: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the distinct words of ``texts``: all or those in lower case, and only those ``among`` others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                words = split_words(part, letters_only=True)
                first = part.data[words.start]
                found = np.unique(words.hash[(first >= 97) & (first <= 122)] if lower else words.hash)
                found = found if among is None else found[np.isin(found, among)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    rows = texts.select("text").mapInArrow(find, "hash bigint").distinct().toPandas()
    return rows["hash"].to_numpy(dtype=np.int64).view(np.uint64)


def common_words(docs: DataFrame, benchmark: DataFrame) -> np.ndarray:
    """Hashes of the benchmark's words that it or a text has in lower case."""
    common = vocabulary(benchmark, lower=True)
    doubtful = np.setdiff1d(vocabulary(benchmark, lower=False), common)
    return np.union1d(common, vocabulary(docs, lower=True, among=doubtful)) if len(doubtful) else common


def windows(texts: DataFrame, sizes: list[int] | None, bitmap: np.ndarray | None, common: np.ndarray) -> DataFrame:
    """(id, place, hash, slots, n_words): template windows with what fills their placeholders.

    ``sizes``: window lengths; None takes the usual length, or all of a shorter text.
    Windows with less than half their words left as they are do not count.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                words = split_words(part, letters_only=True)
                canonical, replaced = template(part, words, common)
                filled = np.concatenate([[0], np.cumsum(replaced)])
                count = np.bincount(words.row, minlength=part.last - part.first)
                for size in sizes or [WINDOW_WORDS]:
                    hashes, at = runs_of(canonical, size)
                    long_enough = np.minimum(size, count[words.row[at]]) >= (size if sizes else LEAST_WORDS)
                    if bitmap is not None:
                        bit = hashes >> np.uint64(64 - BITS)
                        long_enough &= (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                    hashes, at = hashes[long_enough], at[long_enough]
                    stop = np.minimum(at + size, np.searchsorted(words.row, words.row[at], "right"))
                    plain = (filled[stop] - filled[at]) * 2 <= stop - at
                    hashes, at, stop = hashes[plain], at[plain], stop[plain]
                    slots = [words.hash[a:b][replaced[a:b]].view(np.int64) for a, b in zip(at, stop, strict=True)]
                    row = words.row[at]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["id"].slice(part.first, part.last - part.first).take(pa.array(row)),
                            pa.array(at - np.searchsorted(words.row, row)),
                            pa.array(hashes.view(np.int64)),
                            pa.array(slots, pa.list_(pa.int64())),
                            pa.array((stop - at).astype(np.int64)),
                        ],
                        ["id", "place", "hash", "slots", "n_words"],
                    )

    return texts.mapInArrow(find, "id bigint, place bigint, hash bigint, slots array<bigint>, n_words bigint")


def window_bitmap(items: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every window hash: at most 2^18 numbers of 64 bits."""
    bit = F.shiftrightunsigned("hash", 64 - BITS)
    rows = (
        items.groupBy(F.shiftright(bit, 6).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITS}) & 63 as int))")).alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    bitmap[rows["at"].to_numpy(dtype=np.int64)] = rows["bits"]
    return bitmap.view(np.uint64)


def find_items(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Texts that hold a benchmark item: (doc_id, item_id, found_share, changed_slots).

    One row per text and item. found_share: share of the item's windows found;
    changed_slots: placeholders filled otherwise than in the item. Null and
    empty texts hold nothing. Ids are integers; other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    common = common_words(docs, benchmark)
    items = windows(benchmark.select(F.col("item_id").cast("bigint").alias("id"), "text"), None, None, common).persist()
    totals = items.groupBy("id").agg(F.count_distinct("place").alias("windows"))
    sizes = [r[0] for r in items.select("n_words").distinct().collect()]  # at most WINDOW_WORDS of them
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    found = windows(texts, sizes or [WINDOW_WORDS], window_bitmap(items), common)
    aligned = (
        found.alias("d")
        .join(items.alias("i"), "hash")
        .groupBy(F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), (F.col("d.place") - F.col("i.place")).alias("shift"))
        .agg(
            F.collect_set("i.place").alias("places"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("i.slots").alias("item"), F.col("d.slots").alias("text"))))).alias("slots"),
        )
        # One value of the item stands for one value in the text.
        .where(F.size("slots") == F.size(F.array_distinct("slots.item")))
        .withColumn("changed", F.size(F.filter("slots", lambda s: s["item"] != s["text"])))
    )
    return (
        aligned.select("doc_id", "item_id", "changed", F.explode("places").alias("place"))
        .groupBy("doc_id", "item_id", "place").agg(F.min("changed").alias("changed"))
        .groupBy("doc_id", "item_id").agg(F.count("*").alias("found"), F.max("changed").cast("long").alias("changed_slots"))
        .join(totals.withColumnRenamed("id", "item_id"), "item_id")
        .select("doc_id", "item_id", (F.col("found") / F.col("windows")).alias("found_share"), "changed_slots")
        .where(F.col("found_share") >= share)
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = find_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
