"""Removes long byte strings that occurred earlier in a collection.

Every 100-byte window of a text belongs to its anchor, the 32-byte string in it with
the smallest hash, so equal windows have equal anchors wherever they occur. The
windows of one anchor form a cell. Cells whose whole text occurred earlier repeat it
entirely; a cell whose anchor occurs in no other text repeats nothing. What is left are
cells that agree only in part, at the edges of repeated passages. Their repeated
stretches are sorted by a suffix array, built by linear grouping: equal windows
are neighbours in it, and all but the earliest are removed.

Cells travel as packed hashes, each text's bytes only to look up such edges and to
cut the result.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.suffixes import suffix_array
from pricelens.llm.words import _VALUES, BASE, INVERSE, kept, mixed, powers, slices
from pricelens.session import ship_package, work_root
from pricelens.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
#: Cells, or bytes of edges, that one task compares.
PART_CELLS = 1_500_000
PART_BYTES = 4_000_000


def prefix_sums(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(BASE, len(data) + 1)[:-1], out=total[1:])
    return total


def hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings [start, end)."""
    return mixed((total[end] - total[start]) * powers(INVERSE, len(total))[start])


def cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per cell of some texts: text, first and last window, hash of the anchor and of all its text."""
    n, reach = len(data), LENGTH - ANCHOR + 1
    if n < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    total = prefix_sums(data)
    place = np.arange(n - ANCHOR + 1)
    # The hash in the high bits, the place in the low ones: the minimum is the leftmost smallest.
    width = np.uint64(max(1, int(n).bit_length()))
    low = (hashes(total, place, place + ANCHOR) >> width << width) | place.astype(np.uint64)
    size = 1
    while size * 2 <= reach:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[: n - LENGTH + 1], low[reach - size :][: n - LENGTH + 1])
    anchor = (low & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64)
    window = np.arange(len(low))
    row = np.searchsorted(offsets, window, "right") - 1
    inside = window + LENGTH <= offsets[row + 1]
    window, row, anchor = window[inside], row[inside], anchor[inside]
    if not len(window):
        return window, window, window, window, window
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    first, last = window[new], window[np.append(new[1:], True)]
    at = anchor[new]
    whole = hashes(total, first, last + LENGTH) + mixed((last - first).astype(np.uint64))
    return row[new], first - offsets[row[new]], last - offsets[row[new]], hashes(total, at, at + ANCHOR).view(np.int64), whole.view(np.int64)


def packed_cells(texts: DataFrame, parts: int) -> DataFrame:
    """Cells by the part that compares them, in arrays."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            found = []
            for part in slices(batch["text"]):
                row, *rest = cells(part.data, part.offsets)
                found.append((ids[part.first : part.last][row], *rest))
            if not found:
                continue
            columns = [np.concatenate(x) for x in zip(*found, strict=True)]
            to = (mixed(columns[3].view(np.uint64)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            cuts = np.searchsorted(to[order], np.arange(parts + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(cuts, pa.array(c[order].astype(t))) for c, t in zip(columns, (np.int64, np.int32, np.int32, np.int64, np.int64), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *lists], ["part", "id", "first", "last", "anchor", "whole"])

    return texts.mapInArrow(find, "part int, id array<bigint>, first array<int>, last array<int>, anchor array<bigint>, whole array<bigint>")


def settle(frame: pd.DataFrame) -> pd.DataFrame:
    """Cells that repeat an earlier one (no anchor given), and cells that may do so in part."""
    ids, first, last, anchor, whole = (np.concatenate(frame[c].to_numpy()) for c in ("id", "first", "last", "anchor", "whole"))
    order = np.lexsort((first, ids, whole))
    new = np.append(True, whole[order][1:] != whole[order][:-1])[: len(order)]
    again, fresh = order[~new], order[new]
    _, place, count = np.unique(anchor[fresh], return_inverse=True, return_counts=True)
    doubtful = fresh[count[place] > 1]
    chosen = np.concatenate([again, doubtful])
    known = np.arange(len(chosen)) < len(again)
    out = pd.DataFrame({"id": ids[chosen], "first": first[chosen], "last": last[chosen], "anchor": anchor[chosen], "settled": known})
    return out


def compare_edges(frame: pd.DataFrame) -> pd.DataFrame:
    """Repeated windows of cells that agree in part: (id, first, last) for runs of them.

    Distinct stretches of repeated windows are sorted once, whatever their number of
    copies; each carries the earliest place it occurs at.
    """
    texts, ids, firsts = frame["bytes"].tolist(), frame["id"].to_numpy(), frame["first"].to_numpy()
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.append(0, ends[:-1])
    window = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(starts, ends, strict=True)])
    _, place, count = np.unique(hashes(prefix_sums(data), window, window + LENGTH), return_inverse=True, return_counts=True)
    window = window[count[place] > 1]
    if not len(window):
        return pd.DataFrame({"id": [], "first": [], "last": []}, dtype="int64")
    cell = np.searchsorted(ends, window, "right")
    cut = np.flatnonzero(np.append(True, (window[1:] != window[:-1] + 1) | (cell[1:] != cell[:-1])))
    stretches: dict[bytes, list[tuple[int, int]]] = {}
    for a, b in zip(window[cut], window[np.append(cut[1:], len(window)) - 1], strict=True):
        c = int(np.searchsorted(ends, a, "right"))
        stretches.setdefault(data[a : b + LENGTH].tobytes(), []).append((int(ids[c]), int(firsts[c] + a - starts[c])))
    out = []
    known, earliest = list(stretches), []
    for text in known:
        places = sorted(stretches[text])
        earliest.append(places[0])
        out += [(i, at, at + len(text) - LENGTH) for i, at in places[1:]]

    # Bytes make room for a separator and the smallest last byte; UTF-8 has none above 0xF4.
    shifted = bytes(min(b + 2, 255) for b in range(256))
    joined = b"\1".join(t.translate(shifted) for t in known) + b"\1\0"
    sizes = np.array([len(t) for t in known])
    begin = np.cumsum(sizes + 1) - sizes - 1
    order = np.array(suffix_array(joined))
    of = np.searchsorted(begin, order, "right") - 1
    order, of = (x[order + LENGTH <= begin[of] + sizes[of]] for x in (order, of))
    total = prefix_sums(np.frombuffer(joined, np.uint8))
    same = hashes(total, order, order + LENGTH)
    group = np.cumsum(np.append(True, same[1:] != same[:-1]))
    where = np.array(earliest)[of]
    at = where[:, 1] + order - begin[of]
    rank = np.lexsort((at, where[:, 0], group))
    later = rank[~np.append(True, group[rank][1:] != group[rank][:-1])]
    out += zip(where[later, 0], at[later], at[later], strict=True)
    return pd.DataFrame(out, columns=["id", "first", "last"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(id, spans): runs of windows, first and last start in bytes, that occurred earlier."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / 30 / PART_CELLS))
    settled = (
        packed_cells(texts, parts).where(F.size("id") > 0).groupBy("part")
        .applyInPandas(settle, "id bigint, first int, last int, anchor bigint, settled boolean")
    )
    settled = kept(settled, f"{work_root(texts.sparkSession)}/repeats-{uuid.uuid4().hex}")
    doubtful = settled.where("not settled")
    parts = max(1, math.ceil((doubtful.agg(F.sum(F.col("last") - F.col("first") + LENGTH)).first()[0] or 0) / PART_BYTES))
    wanted = doubtful.groupBy("id").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("cells"))
    cell = F.explode("cells").alias("cell")
    edges = (
        texts.select("id", F.encode("text", "UTF-8").alias("bytes")).join(wanted, "id").select("id", "bytes", cell)
        .select(
            F.pmod(F.xxhash64("cell.anchor"), F.lit(parts)).alias("part"), "id", "cell.first",
            F.substring("bytes", F.col("cell.first") + 1, F.col("cell.last") - F.col("cell.first") + LENGTH).alias("bytes"),
        )
        .groupBy("part").applyInPandas(compare_edges, "id bigint, first int, last int")
    )
    every = settled.where("settled").select("id", "first", "last").unionByName(edges)
    return every.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) for each row of ``docs``.

    A byte is removed if a 100-byte string that covers it also starts earlier, in a text with a
    smaller id or in the same text; strings are judged on the input. ``kept`` holds the
    other bytes in order. Ids are distinct integers. A null text counts as empty.
    Other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    @F.pandas_udf("kept binary, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans, strict=True):
            data = text.encode()
            if found is None or not len(found):
                out.append((data, 0, 0))
                continue
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, [s["first"] for s in found], 1)
            np.add.at(depth, [s["last"] + LENGTH for s in found], -1)
            gone = np.cumsum(depth)[:-1] > 0
            starts = gone & np.append(True, ~gone[:-1])
            out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(starts.sum())))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    return texts.join(repeated_spans(texts), "id", "left").select(
        F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")
    ).select(id_col, "n_bytes", "cut.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
