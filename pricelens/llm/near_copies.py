"""Similarity join of texts on five-word shingles.

Every text becomes a fixed number of sampled tokens: the smallest shingles under
as many hash functions. Two texts with Jaccard similarity s agree in each token
with probability s. In each run, texts with the same token form a bucket, and
texts in a small bucket are compared with each other. Runs are repeated until
the chance to miss a pair at the threshold is below 1 - recall.

Large buckets hold large groups of copies, or texts with a common passage. Their
texts are joined by their rarest shingles instead, which misses no pair: two
similar texts have so many shingles in common that the rarest ones of each,
as many as it may have for itself and one more, cannot all be different.

Candidate groups are then compared exactly, on their whole shingle sets. Texts
with equal sets are compared once. A large group is cut into blocks, and each
pair of blocks is one task's work, so no group has to fit into a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.components import connected_components, lowest_connected
from pricelens.llm.words import mixed, runs_of, slices, split_words
from pricelens.session import ensure_checkpoint_dir, ship_package
from pricelens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999998
#: Texts of a bucket with more are joined by their rarest shingles.
BUCKET = 64
#: Sampled tokens per run. One names the bucket; all of them tell how alike two of its texts are.
RUN_TOKENS = 4
#: Texts of a candidate group that are compared with as many others in one task.
BLOCK = 512


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first and last row, all distinct shingles by row, and where each row's start."""
    for part in slices(texts):
        words = split_words(part, letters_only=True)
        hashes, at = runs_of(words, SHINGLE_WORDS)
        row = words.row[at]
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        hashes, row = hashes[new], row[new]
        yield part.first, part.last, hashes, np.searchsorted(row, np.arange(part.last - part.first + 1))


def signatures(docs: DataFrame, tokens: int) -> DataFrame:
    """(id, set_hash, tokens): a hash of the text's shingle set and its sampled tokens.

    Texts without words have no tokens; their set hash is that of the text.
    """
    seeds = mixed(np.arange(1, tokens + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, start in shingle_sets(batch["text"]):
                filled = np.flatnonzero(start[1:] > start[:-1])
                tokens_of = np.zeros((last - first, len(seeds)), np.int32)
                sums = np.zeros(last - first, np.int64)
                if len(filled):
                    at = start[filled]
                    sums[filled] = mixed(np.add.reduceat(mixed(hashes), at)).view(np.int64)
                    for i, seed in enumerate(seeds):
                        spread = hashes * seed
                        spread >>= np.uint64(32)
                        tokens_of[filled, i] = np.minimum.reduceat(spread.astype(np.uint32), at).view(np.int32)
                has = np.zeros(last - first, bool)
                has[filled] = True
                lists = pa.ListArray.from_arrays(np.arange(last - first + 1, dtype=np.int32) * len(seeds), tokens_of.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, last - first), batch["text_hash"].slice(first, last - first), pa.array(sums), pa.array(has), lists],
                    ["id", "text_hash", "sums", "has_words", "tokens"],
                )

    return (
        docs.select("id", "text", F.xxhash64("text").alias("text_hash"))
        .mapInArrow(sign, "id bigint, text_hash bigint, sums bigint, has_words boolean, tokens array<int>")
        .select("id", F.when(F.col("has_words"), F.col("sums")).otherwise(F.col("text_hash")).alias("set_hash"), "has_words", "tokens")
    )


def buckets(sets: DataFrame, runs: int) -> DataFrame:
    """(id, bucket, size) for every text and run in which another text has the same token."""
    token = F.col("tokens")[F.col("run") * RUN_TOKENS]
    nodes = (
        sets.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
        .select("id", F.xxhash64("run", token).alias("bucket"))
    )
    sizes = nodes.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return nodes.join(sizes, "bucket").checkpoint()


def bucket_links(sets: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the texts of one small bucket whose sampled tokens mostly agree."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            # The last rows of the batch before may share a bucket with the first of this one.
            table = pa.Table.from_batches([batch])
            table = (pa.concat_tables([rest, table]) if rest is not None else table).combine_chunks()
            old = rest.num_rows if rest is not None else 0
            rest = table.slice(max(0, table.num_rows - BUCKET))
            bucket, ids = table["bucket"].to_numpy(), table["id"].to_numpy()
            tokens = table["tokens"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            near = [np.zeros((2, 0), np.int64)]
            for step in range(1, min(BUCKET, len(ids))):
                i = np.flatnonzero((bucket[step:] == bucket[:-step]) & (np.arange(step, len(ids)) >= old))
                i = i[(tokens[i] == tokens[i + step]).mean(axis=1) >= similarity - 0.4]
                near.append(np.stack([i, i + step]))
            # One link for each text says as much about groups as all of them do.
            low = lowest_connected(len(ids), *np.hstack(near))
            linked = np.flatnonzero(low < np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[low[linked]])], ["a", "b"])

    return (
        members.join(sets.select("id", "tokens"), "id").select("bucket", "id", "tokens")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def shingle_links(texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect every pair of texts at the threshold, whatever they share with others.

    A text of n shingles has at least similarity * n of them in common with a similar one. So the
    two share one of their n - similarity * n + 1 first shingles in any order that is the same for all
    texts. The rarest come first, so that a common passage brings together only texts of little else.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, start in shingle_sets(batch["text"]):
                size = np.diff(start)
                ids = np.repeat(batch["id"].slice(first, last - first).to_numpy(), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(np.repeat(size, size)), pa.array(hashes.view(np.int64))], ["id", "size", "shingle"]
                )

    shingles = texts.select("id", "text").mapInArrow(spread, "id bigint, size bigint, shingle bigint")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("id")
    first = F.col("size") - F.ceil(F.col("size") * similarity - 1e-6) + 1
    # Shingles of this text only come first, but link it to none.
    unshared = F.col("size") - F.count("*").over(own)
    rarest = (
        shingles.join(shared, "shingle")
        .select("id", "shingle", (first - unshared).alias("room"), F.row_number().over(own.orderBy("texts", "shingle")).alias("place"))
        .where("place <= room")
        .select("id", "shingle")
        .checkpoint()
    )
    lowest = rarest.groupBy("shingle").agg(F.min("id").alias("low"))
    return rarest.join(lowest, "shingle").where("id != low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()


def candidate_links(sets: DataFrame, texts: DataFrame, runs: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect all texts which may be near copies of each other."""
    members = buckets(sets, runs)
    crowded = texts.join(members.where(F.col("size") > BUCKET).select("id").distinct(), "id").checkpoint()
    small = members.where(F.col("size") <= BUCKET).select("id", "bucket")
    return bucket_links(sets, small, similarity).unionByName(shingle_links(crowded, similarity))


def compare_exactly(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs (left row, right column) of hash sets have at least that Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    row_of, column_of = np.full(len(sets), -1), np.full(len(sets), -1)
    row_of[left], column_of[right] = np.arange(len(left)), np.arange(len(right))
    width = 4096
    for low in range(0, len(values), width):
        a, b = np.searchsorted(place, [low, low + width])
        own, column = owner[a:b], place[a:b] - low
        rows, columns = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        here = row_of[own] >= 0
        rows[row_of[own[here]], column[here]] = 1
        here = column_of[own] >= 0
        columns[column_of[own[here]], column[here]] = 1
        shared += rows @ columns.T
    union = sizes[left][:, None] + sizes[right][None, :] - shared
    return shared >= similarity * union - 1e-6


def verified(members: DataFrame, similarity: float) -> DataFrame:
    """Exact comparison within candidate groups.

    ``members``: id, component, copies, shingles. Returns (id, links, low): links found
    by one task, counted with their copies, and an id of the same linked group.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.join(sizes, "component")
        .withColumn("own", own)
        .withColumn("other", other)
        .withColumn("x", F.least("own", "other"))
        .withColumn("y", F.greatest("own", "other"))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(4096))).otherwise(F.xxhash64("component", "x", "y")))
        .select("task", "component", "x", "y", "own", "id", "copies", "shingles")
    )

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, x, y), group in frame.groupby(["component", "x", "y"], sort=False):
            if len(group) < 2:
                continue
            sets, block = group["shingles"].tolist(), group["own"].to_numpy()
            left, right = np.flatnonzero(block == x), np.flatnonzero(block == y)
            linked = compare_exactly(sets, left, right, similarity) if len(left) and len(right) else np.zeros((len(left), len(right)), bool)
            if x == y:
                np.fill_diagonal(linked, False)
            ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
            links = np.zeros(len(ids), np.int64)
            links[left] += linked @ copies[right]
            if x != y:
                links[right] += linked.T @ copies[left]
            a, b = np.nonzero(linked)
            place = np.argsort(ids)  # so that the lowest place has the lowest id
            rank = np.argsort(place)
            low = ids[place[lowest_connected(len(ids), rank[left[a]], rank[right[b]])[rank]]]
            out.append(pd.DataFrame({"id": ids, "links": links, "low": low})[links > 0])
        return pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "low": []}, dtype="int64")

    return dealt.groupBy("task").applyInPandas(count, "id bigint, links bigint, low bigint")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(id, class_id, n_links) for every row of ``docs``.

    Two texts are linked if their sets of five-word shingles (lower case, without
    punctuation) have a Jaccard similarity of at least ``similarity``. A class is
    what links connect, named by its smallest id; n_links counts the other rows
    that a row is linked to. A text of fewer words is one shingle. Texts without
    words, null ones included, are linked to equal texts only. Ids are integers;
    other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    runs = runs_needed(similarity, recall)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = signatures(texts, runs * RUN_TOKENS).checkpoint()
    same = signed.groupBy("set_hash").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    sets = signed.where("has_words").join(same.select("id", "copies"), "id").select("id", "copies", "tokens")
    groups = connected_components(candidate_links(sets, texts, runs, similarity)).join(same.select("id", "copies"), "id")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, start in shingle_sets(batch["text"]):
                lists = pa.ListArray.from_arrays(start.astype(np.int32), hashes.view(np.int64))
                others = [batch[c].slice(first, last - first) for c in ("id", "component", "copies")]
                yield pa.RecordBatch.from_arrays([*others, lists], ["id", "component", "copies", "shingles"])

    members = (
        texts.join(groups, "id").select("id", "component", "copies", "text")
        .mapInArrow(shingled, "id bigint, component bigint, copies bigint, shingles array<bigint>")
        .checkpoint()
    )
    found = verified(members, similarity).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    linked = same.join(links, "id", "left").join(classes, "id", "left").select(
        "set_hash",
        F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signed.select("id", "set_hash").join(linked, "set_hash").select(F.col("id").alias(id_col), "class_id", "n_links")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy class of every document and its number of links."""
    return near_copies(read_table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near copies, with all its columns."""
    copies = near_copies(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
