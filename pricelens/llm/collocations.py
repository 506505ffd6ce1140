"""Phrases whose words occur together more often than apart, found by dynamic itemset counting.

A phrase cannot be frequent unless the two phrases without its last and without its first word are. Instead
of one pass over the collection per length, all lengths are counted in turns over its shards: as soon
as both shorter phrases have reached the threshold, counting of the longer one starts with the
next shard, and it ends when every shard has been read once since then.

Phrases are counted by 64-bit keys made of their language and words. Which keys have reached the
threshold is kept in a table of fixed size, where different keys may share a slot: that can only let more
phrases be counted. The phrases that stay frequent get their words in a last pass, from texts of one
group that is known to have them, so that not every task names them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.words import SPACE, Slice, mixed, rows_per_batch, slices, split_words
from pricelens.session import ship_package, stored
from pricelens.sources.tables import read_table

LONGEST = 3
LEAST_COUNT = 10
PHRASES_PER_LANGUAGE = 2000

#: A phrase inside a longer one with at least this share of its occurrences is left out.
COVERED_PERCENT = 50

#: Parts that the collection is read in.
SHARDS = 2

#: Slots that tell since when a key is frequent, one byte each.
SLOTS = 1 << 24

#: Slots that tell in which group of texts a frequent phrase occurs, and the value for several groups.
NAMING_SLOTS = 1 << 25
GROUPS = 254
ANY_GROUP = 255

#: Keys that a task gathers before it counts them.
GATHERED = 4_000_000

#: Bytes between which no phrase goes on: punctuation and the controls from line feed to carriage return.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Phrases:
    """Keys of all phrases of a slice of texts, by number of words; index i is the phrase from word i."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    keys: list[np.ndarray]  # keys[0]: of the language
    whole: list[np.ndarray]  # whether the phrase lies within one piece of text


def phrases_of(part: Slice, languages: np.ndarray, longest: int) -> Phrases:
    """Phrases of up to ``longest`` words; ``languages`` has a key for each row of the slice."""
    words = split_words(part, letters_only=False, space=SPACE | BREAKS)
    n = len(words.hash)
    breaks = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(BREAKS[part.data], out=breaks[1:])
    piece = breaks[words.start] + words.row  # grows with every break and every text
    own = languages[words.row]
    single = mixed(words.hash + own)
    keys, whole = [own, single], [np.ones(n, bool), np.ones(n, bool)]
    for size in range(2, longest + 1):
        rest = max(n - size + 1, 0)
        keys.append(mixed(keys[-1][:rest] * _STEP + single[n - rest :]))
        whole.append(piece[:rest] == piece[n - rest :])
    return Phrases(words.start, words.end, words.row, keys, whole)


def language_keys(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``lang_key`` as unsigned numbers."""
    return batch.column("lang_key").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def looked_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What a table of slots, a power of two of them, has for each key."""
    return table[(keys >> np.uint64(8)) & np.uint64(len(table) - 1)]


def text_groups(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``group``: a number from 1 to ``GROUPS``."""
    return batch.column("group").to_numpy(zero_copy_only=False).astype(np.uint8)


def packed(tables: list[np.ndarray]) -> list[bytes]:
    """Tables of slots as tasks get them: mostly empty, so small when compressed."""
    return [compress(table.view(np.uint8), 1) for table in tables]


def unpacked(tables: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(decompress(table), np.uint8) for table in tables]


def frequent_slots(frequent: DataFrame, slots: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By size, which of ``slots`` slots the keys take, and the group of texts that has them."""
    slot = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(slots - 1)).cast("int").alias("slot")
    group = F.when(F.min("group") == F.max("group"), F.min("group")).otherwise(F.lit(ANY_GROUP).cast("short"))
    found = frequent.groupBy("size", slot).agg(group.alias("group")).toArrow()
    sizes, taken, groups = (found[c].to_numpy() for c in ("size", "slot", "group"))
    return {size: (taken[sizes == size], groups[sizes == size]) for size in np.unique(sizes).tolist()}


def added(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum partial counts; of the groups of texts that have a phrase, keep one."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.min("group").alias("group"))


def count_shard(texts: DataFrame, step: int, since: list[np.ndarray], longest: int, shards: int) -> DataFrame:
    """Counts of the phrases that are due in a step: (size, begun, key, n, group).

    ``since[size]`` has, per slot, the step from which phrases of that size count as frequent, 0 for never.
    Size 0 counts the words of a language.
    """
    known = texts.sparkSession.sparkContext.broadcast(packed(since))
    most = GATHERED

    def due(found: Phrases, size: int, since: list[np.ndarray], groups: np.ndarray) -> tuple[np.ndarray, ...]:
        """Keys of this size that are counted now, the step in which their count began, and their text's group."""
        keys = found.keys[size]
        group = groups[found.row[: len(keys)]]
        if size < 2:
            return keys, np.zeros(len(keys), np.uint8), group
        shorter = looked_up(since[size - 1], found.keys[size - 1])
        first, last = shorter[: len(keys)], shorter[len(shorter) - len(keys) :]
        begun = np.maximum(first, last)
        now = found.whole[size] & (first > 0) & (last > 0) & (begun.astype(int) > step - shards)
        return keys[now], begun[now], group[now]

    def counted(size: int, gathered: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        keys, begun, group = (np.concatenate(arrays) for arrays in zip(*gathered, strict=True))
        for turn in np.unique(begun).tolist():
            own, first, n = np.unique(keys[begun == turn], return_index=True, return_counts=True)
            groups = group[begun == turn][first].astype(np.int16)
            for i in range(0, len(own), 100_000):
                some = own[i : i + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(some), size, np.int32)),
                        pa.array(np.full(len(some), turn, np.int32)),
                        pa.array(some.view(np.int64)),
                        pa.array(n[i : i + 100_000].astype(np.int64)),
                        pa.array(groups[i : i + 100_000]),
                    ],
                    ["size", "begun", "key", "n", "group"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = unpacked(known.value)
        sizes = range(0 if step < shards else 2, longest + 1)
        gathered: dict[int, list] = {size: [] for size in sizes}
        waiting = dict.fromkeys(sizes, 0)
        for batch in batches:
            languages, groups = language_keys(batch), text_groups(batch)
            for part in slices(batch.column("text")):
                found = phrases_of(part, languages[part.first : part.last], longest)
                for size in sizes:
                    gathered[size].append(due(found, size, since, groups[part.first : part.last]))
                    waiting[size] += len(gathered[size][-1][0])
                    if waiting[size] > most:
                        yield from counted(size, gathered[size])
                        gathered[size], waiting[size] = [], 0
        for size in sizes:
            if waiting[size]:
                yield from counted(size, gathered[size])

    shard = F.pmod(F.xxhash64("text"), F.lit(shards)) == step % shards
    rows = texts.where(shard).mapInArrow(count, "size int, begun int, key bigint, n bigint, group short")
    return added(rows, "size", "begun", "key")


def frequent_phrases(texts: DataFrame, least: int, longest: int, shards: int) -> DataFrame:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences: (size, key, n, group).

    Every phrase's count covers each shard once. Size 0 has the number of words of each language.
    """
    since = [np.zeros(SLOTS if 0 < size < longest else 1, np.uint8) for size in range(longest)]
    steps: list[DataFrame] = []
    complete: list[DataFrame] = []
    while len(steps) < shards or any((slots > len(steps) - shards).any() for slots in since[1:]):
        step = len(steps)
        steps.append(stored(count_shard(texts, step, since, longest, shards)))
        for begun in range(max(0, step - shards + 1), step + 1):
            own = [counts.where(F.col("begun") == begun).drop("begun") for counts in steps[begun:]]
            if len(own) > 1:
                own = [added(reduce(DataFrame.unionByName, own), "size", "key")]
            frequent = own[0].where((F.col("n") >= least) | (F.col("size") == 0))
            if begun == step - shards + 1:
                frequent = stored(frequent)
                complete.append(frequent)
            for size, (slots, _) in frequent_slots(frequent.where(F.col("size").between(1, longest - 1)), SLOTS).items():
                since[size][slots[since[size][slots] == 0]] = step + 1
    return reduce(DataFrame.unionByName, complete)


def name_phrases(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """The words of frequent phrases of two or more, one row per place to cut them in two.

    Columns: lang, lang_key, phrase, size, key, cut (words in the first part), and the keys ``first``
    and ``rest`` of the parts. Phrases that share a slot with a frequent one may come along.
    """
    wanted = [np.zeros(NAMING_SLOTS if size > 1 else 1, np.uint8) for size in range(longest + 1)]
    for size, (slots, groups) in frequent_slots(frequent.where("size > 1"), NAMING_SLOTS).items():
        wanted[size][slots] = groups
    known = texts.sparkSession.sparkContext.broadcast(packed(wanted))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = unpacked(known.value)
        seen: dict[int, np.ndarray] = {size: np.zeros(0, np.uint64) for size in range(2, longest + 1)}
        for batch in batches:
            languages, groups, lang = language_keys(batch), text_groups(batch), batch.column("lang")
            for part in slices(batch.column("text"), 1 << 23):
                found = phrases_of(part, languages[part.first : part.last], longest)
                for size in seen:
                    keys = found.keys[size]
                    group = looked_up(wanted[size], keys)
                    here = groups[part.first : part.last][found.row[: len(keys)]]
                    at = np.flatnonzero(found.whole[size] & ((group == here) | (group == ANY_GROUP)))
                    at = at[~np.isin(keys[at], seen[size])]
                    own, first = np.unique(keys[at], return_index=True)
                    if not len(own):
                        continue
                    at = at[first]
                    seen[size] = np.concatenate([seen[size], own])[-GATHERED:]
                    texts_of = words_between(part, found.start[at], found.end[at + size - 1])
                    rows = pa.array(found.row[at] + part.first)
                    for cut in range(1, size):
                        yield pa.RecordBatch.from_arrays(
                            [
                                lang.take(rows),
                                pa.array(found.keys[0][at].view(np.int64)),
                                texts_of,
                                pa.array(np.full(len(at), size, np.int32)),
                                pa.array(own.view(np.int64)),
                                pa.array(np.full(len(at), cut, np.int32)),
                                pa.array(found.keys[cut][at].view(np.int64)),
                                pa.array(found.keys[size - cut][at + cut].view(np.int64)),
                            ],
                            ["lang", "lang_key", "phrase", "size", "key", "cut", "first", "rest"],
                        )

    schema = "lang string, lang_key bigint, phrase string, size int, key bigint, cut int, first bigint, rest bigint"
    return texts.mapInArrow(name, schema).distinct()


def words_between(part: Slice, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The text from each start to its end, A-Z in lower case and one space between words."""
    data = part.data.tobytes()
    return pa.array(
        [b" ".join(data[a:b].lower().split()).decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.string()
    )


def collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    top: int = PHRASES_PER_LANGUAGE,
    covered_percent: int = COVERED_PERCENT,
    shards: int = SHARDS,
) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    ``docs`` has text and lang; a null text is empty, a null lang is ``und``. A phrase of ``a`` occurrences is
    cut into two parts with ``l`` and ``r``, where a * a / (l * r) is lowest; that value in millionths is its
    score. Phrases that mostly occur inside a longer one are left out. Rows may repeat and count each time.
    """
    ship_package(docs.sparkSession)
    rows_per_batch(docs.sparkSession, 1000)
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    text = F.coalesce("text", F.lit(""))
    group = (F.pmod(F.xxhash64(text), F.lit(GROUPS)) + 1).cast("short")
    texts = docs.select(
        text.alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), group.alias("group")
    )
    counts = frequent_phrases(texts, least, longest, shards)
    names = stored(name_phrases(texts, counts, longest))

    def counted(size: str, key: str, n: str) -> DataFrame:
        return counts.select(F.col("size").alias(size), F.col("key").alias(key), F.col("n").alias(n))

    parts = (
        names.withColumns({"of_first": F.col("cut"), "of_rest": F.col("size") - F.col("cut")})
        .join(counted("size", "key", "a"), ["size", "key"])
        .join(counted("of_first", "first", "l"), ["of_first", "first"])
        .join(counted("of_rest", "rest", "r"), ["of_rest", "rest"])
    )
    # Decimals, as these products may pass 64 bits.
    score = F.expr("1000000 * cast(a AS decimal(15,0)) * cast(a AS decimal(15,0)) div (cast(l AS decimal(15,0)) * cast(r AS decimal(15,0)))")
    parts = stored(parts.withColumn("score", score))

    # A phrase one word longer is enough to look at: one that is longer still occurs in it.
    begins = parts.where("size > 2 AND of_rest = 1").where(100 * F.col("a") >= covered_percent * F.col("l"))
    ends = parts.where("size > 2 AND of_first = 1").where(100 * F.col("a") >= covered_percent * F.col("r"))
    shorter = (F.col("size") - 1).alias("size")
    covered = begins.select(shorter, F.col("first").alias("key")).union(ends.select(shorter, F.col("rest").alias("key")))
    phrases = (
        parts.groupBy("lang", "lang_key", "phrase", "size", "key", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
        .join(covered.distinct(), ["size", "key"], "left_anti")
        .select("lang", "lang_key", "phrase", "a", "best.l", "best.r", "best.score")
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("size = 0").select(F.col("key").alias("lang_key"), "n")
    return (
        phrases.withColumn("rank", F.row_number().over(best_first).cast("bigint"))
        .where(F.col("rank") <= top)
        .join(totals, "lang_key")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of a folder's documents."""
    return collocations(read_table(spark, folder, "documents"))
