"""Scores texts with a hierarchical Pitman-Yor language model.

Restaurants form a tree: the two words before a word have one, its parent is that of
the one word before, whose parent is that of the language; all languages share one
parent, whose new dishes are words never seen before. Customers are words, and the
tables of a restaurant are customers of its parent. So word sequences are seated from
the longest contexts down to single words, and a score backs off the other way. The
tables of a word after a context are drawn once, with the parent's probability taken
from the counts of the blocks that hold the sequence. In a language's restaurant they are
sampled by Gibbs: the word's customers leave and are seated again one after the
other, given the tables of all other languages; the predictive probabilities of
several sweeps are averaged. On top, each document has a restaurant that fills while it
is read, so what it repeats becomes likelier; there as elsewhere, a word that training texts
lack is the one event of a new word. The score is the probability of the whole text.

Texts are packed into blocks, numbering the distinct words of a block. A word or
sequence and its count travel once per block to the task that seats it, and its
seating travels back once. Tasks share out whole sequences, so the words after a
frequent context are spread over all of them. No table of all words is ever in one place.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import Slice, kept, mixed, rows_per_batch, slices, split_words
from pricelens.session import ship_package, work_root
from pricelens.sources.tables import read_table

#: Discount and strength of the restaurants of documents, languages and the root.
DOCUMENT, LANGUAGE, ROOT = (0.6, 400.0), (0.7, 50.0), (0.5, 10.0)
#: The same for the restaurants of one preceding word, of two, and so on.
CONTEXTS = ((0.75, 5.0), (0.85, 2.0))
SWEEPS, BURN_IN = 8, 3
#: Distinct words or sequences, over all blocks, that one task seats.
PART_WORDS = 750_000
#: Texts that are read at a time.
BLOCK_TEXTS = 2_000
#: A block is closed when it has so many tokens: larger blocks repeat fewer words, but each is read whole.
BLOCK_TOKENS = 500_000
#: Tokens of all open blocks of a task, at which all are closed.
WAITING_TOKENS = 3_000_000
END = np.uint64(0x2545F4914F6CDD1D)  # the token after a text's last word


def tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, an end token after each text, and tokens by text."""
    words = split_words(part, letters_only=False)
    count = np.bincount(words.row, minlength=part.last - part.first)
    return np.insert(words.hash, np.cumsum(count), END), count + 1


def pack(docs: DataFrame) -> DataFrame:
    """Blocks of texts of one language: ids, lengths in tokens, which texts are learned from,
    distinct words in order of their hashes with training counts, and each token's place among them."""

    def packed(number: int, language: str, read: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, learned, lengths, hashes = (np.concatenate(x) for x in zip(*read, strict=True))
        words, place = np.unique(hashes, return_inverse=True)
        counts = np.bincount(place, np.repeat(learned, lengths), len(words)).astype(np.int64)
        row = {
            "block": [number], "lang": [language], "ids": [ids], "lengths": [lengths], "learned": [learned],
            "n_words": [len(words)], "n_learned": [int(counts.sum())],
        } | {k: [squeezed(k, v)] for k, v in (("words", words.view(np.int64)), ("counts", counts), ("places", place))}
        return pa.RecordBatch.from_pydict(row, schema=PACKED)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[str, list[tuple[np.ndarray, ...]]] = {}  # texts of languages that do not fill a block yet
        size: dict[str, int] = {}
        for batch in batches:
            languages = batch["lang"].to_pandas()
            for language, rows in languages.groupby(languages).groups.items():
                chosen = batch.take(pa.array(np.asarray(rows)))
                hashes, lengths = (np.concatenate(x) for x in zip(*map(tokens, slices(chosen["text"])), strict=True))
                waiting.setdefault(language, []).append((chosen["id"].to_numpy(zero_copy_only=False), ~chosen["held_out"].to_numpy(zero_copy_only=False), lengths, hashes))
                size[language] = size.get(language, 0) + len(hashes)
            crowded = sum(size.values()) >= WAITING_TOKENS
            for language in [k for k, n in size.items() if crowded or n >= BLOCK_TOKENS]:
                yield packed(number, language, waiting.pop(language))
                del size[language]
                number += 1
        for language, read in waiting.items():
            yield packed(number, language, read)
            number += 1

    return docs.mapInArrow(
        blocks,
        "block bigint, lang string, ids array<bigint>, lengths array<bigint>, learned array<boolean>, n_words bigint, n_learned bigint, words binary, counts binary, places binary",
    )


_LONGS = pa.list_(pa.int64())
PACKED = pa.schema(
    [("block", pa.int64()), ("lang", pa.string()), ("ids", _LONGS), ("lengths", _LONGS), ("learned", pa.list_(pa.bool_())), ("n_words", pa.int64()), ("n_learned", pa.int64())]
    + [(k, pa.binary()) for k in ("words", "counts", "places")]
)


#: Number types of the arrays that are kept or travel between tasks as bytes.
SENT = {
    "words": np.int64, "customers": np.int64, "inside": np.int64, "laid": np.int64, "opening": np.int8, "counts": np.int64,
    "tables": np.int64, "chief": np.bool_, "known": np.int64, "local": np.float32, "root": np.float32, "places": np.int32,
}
ZSTD = pa.Codec("zstd")


def squeezed(column: str, values: np.ndarray) -> bytes:
    """An array in few bytes: their number for each value and in all, then all first bytes, all second ones and so on, compressed.

    Words are in order of their hashes, so the steps between them are kept: these have fewer digits.
    """
    values = np.asarray(values, SENT[column])
    if column == "words":
        values = np.diff(values.view(np.uint64), prepend=np.uint64(0))
    elif values.dtype in (np.int64, np.int32):  # none is negative
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
    if values.itemsize > 1:
        by_digit = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    else:
        by_digit = np.ascontiguousarray(values)
    return bytes([values.itemsize]) + by_digit.nbytes.to_bytes(8, "little") + ZSTD.compress(by_digit, asbytes=True)


def unsqueezed(column: str, data: bytes) -> np.ndarray:
    """The array that ``squeezed`` turned into ``data``."""
    kind, digits = np.dtype(SENT[column]), data[0]
    values = np.frombuffer(ZSTD.decompress(data[9:], int.from_bytes(data[1:9], "little")), np.uint8)
    if digits > 1:
        values = np.ascontiguousarray(values.reshape(digits, -1).T).reshape(-1)
    if column == "words":
        return np.cumsum(values.view(np.uint64), dtype=np.uint64).view(kind)
    return values.view(kind) if digits == kind.itemsize else values.view(f"u{digits}").astype(kind)


def as_bytes(frame: pd.DataFrame) -> pd.DataFrame:
    """The frame with its arrays as few bytes, which Spark passes on without looking at each number."""
    turned = {c: [squeezed(c, v) if isinstance(v, np.ndarray) else None for v in frame[c]] for c in frame if c in SENT and frame[c].dtype == object}
    return frame.assign(**turned)


def as_arrays(frame: pd.DataFrame) -> pd.DataFrame:
    """The frame with the arrays that ``as_bytes`` turned into bytes."""
    turned = {c: [unsqueezed(c, v) if isinstance(v, bytes) else v for v in frame[c]] for c in frame if c in SENT and frame[c].dtype == object}
    return frame.assign(**turned)


@dataclass(frozen=True)
class Sequences:
    """The distinct word sequences of one length in a block, in order of their hashes.

    ``place``: that of the sequence which ends at each token, and last that of end
    tokens only, which stand before a text. ``shorter`` and ``context``: places of the
    sequence without its first and without its last word, one word shorter.
    """

    keys: np.ndarray
    place: np.ndarray
    shorter: np.ndarray | None = None
    context: np.ndarray | None = None


def before(lengths: np.ndarray) -> np.ndarray:
    """For each token the one before it in its text; for the first, the place after all tokens."""
    n = int(lengths.sum())
    last = np.append(np.arange(-1, n - 1), n)
    last[np.cumsum(lengths) - lengths] = n
    return last


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, an index of each, and every value's place among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(values)]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], order[new], place


def sequences(block: pd.Series, longest: int) -> list[Sequences]:
    """A block's words, then its sequences with one preceding word, up to ``longest`` of them."""
    words = np.asarray(block["words"]).view(np.uint64)
    place = np.append(block["places"], np.searchsorted(words, END))
    found, word, last = [Sequences(words, place)], words[place], before(np.asarray(block["lengths"]))
    language = np.frombuffer(hashlib.blake2b(block["lang"].encode(), digest_size=8).digest(), np.uint64)
    whole = word + language
    for _ in range(longest):
        whole = mixed(whole[last] * np.uint64(0xD6E8FEB86659FD93) + word)
        keys, one, place = distinct(whole)
        shorter = found[-1].place
        found.append(Sequences(keys, place, shorter[one], shorter[last[one]]))
    return found


def openings(found: list[Sequences], learned: np.ndarray) -> np.ndarray:
    """How readily a customer of each longest sequence opens a table, by the block's own
    counts: the weight of new tables in its restaurant times the parent's probability.
    In quarters of a power of two."""
    count = [np.bincount(s.place[:-1], learned, len(s.keys)) for s in found[-2:]]
    parent, own = found[-2:]
    discount, strength = CONTEXTS[len(found) - 2]
    tables = np.bincount(own.context, count[1] > 0, len(parent.keys))[own.context]
    if parent.context is None:
        (less, more), beside = LANGUAGE, learned.sum()
    else:
        less, more = CONTEXTS[len(found) - 3]
        beside = np.bincount(parent.context, count[0])[parent.context][own.shorter]
    chance = np.maximum(count[0][own.shorter] - less, 1e-3) / (beside + more)
    return np.clip(np.round(4 * np.log2((strength + discount * tables) * chance)), -127, 127).astype(np.int8)


def ask(block: pd.Series, seated: pd.DataFrame | None, level: int, parts: int) -> pd.DataFrame:
    """What a block sends to the tasks that seat its sequences with ``level`` preceding words.

    ``seated``: how those one word longer were seated, None for the longest. Their
    tables are customers here. ``inside`` and ``laid`` are the block's share of the
    customers and tables in the restaurant that has the sequence as its context; the
    longest sequences are no context.
    """
    found = sequences(block, level + (seated is not None))
    own, learned = found[level], np.repeat(block["learned"], block["lengths"])
    n = len(own.keys)
    if seated is None:
        customers, contexts = np.bincount(own.place[:-1], learned, n), {}
    else:
        rows = seated[seated["level"] == level + 1].sort_values("part")
        customers_above, tables, chief = (np.concatenate(rows[c].to_numpy()) for c in ("customers", "tables", "chief"))
        longer = found[level + 1]
        customers = np.bincount(longer.shorter, tables * chief, n)
        contexts = {k: np.bincount(longer.context, v * chief, n).astype(np.int64) for k, v in (("inside", customers_above), ("laid", tables))}
    cuts = np.searchsorted(own.keys, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts if parts > 1 else 0))
    sent = {"words": own.keys.view(np.int64), "customers": customers.astype(np.int64)} | contexts
    sent |= {"opening": openings(found[: level + 1], learned)} if level else {"counts": np.asarray(block["counts"])}
    out = pd.DataFrame({"block": block["block"], "lang": block["lang"], "part": np.arange(parts)} | {k: np.split(v, cuts) for k, v in sent.items()})
    return out[out["words"].map(len) > 0]


def seat_sequences(level: int, frame: pd.DataFrame) -> pd.DataFrame:
    """Seat one part's sequences with ``level`` preceding words.

    For each block and sequence: customers and tables of its last word after the
    others, whether this block passes the tables on to the parent, and all customers and tables of
    the restaurant that has the sequence as its context.
    """
    frame = frame.sort_values("block")
    cuts = np.cumsum(frame["words"].map(len).to_numpy())[:-1]
    column = lambda name: np.concatenate(frame[name].to_numpy())
    keys, _, place = distinct(column("words"))
    total = lambda values: np.bincount(place, values, len(keys))
    given = column("customers")
    customers = total(given).astype(np.int64)
    opening = total(np.exp2(column("opening") / 4) * (given > 0))
    tables = seat(customers, opening, CONTEXTS[level - 1][0], np.random.default_rng(abs(int(keys[0])))).astype(np.int64)
    holds = np.flatnonzero(given > 0)
    chief = np.zeros(len(place), bool)
    chief[holds[np.unique(place[holds], return_index=True)[1]]] = True
    sent = {"customers": customers[place], "tables": tables[place], "chief": chief}
    sent |= {k: total(column(k)).astype(np.int64)[place] for k in ("inside", "laid") if k in frame}
    out = pd.DataFrame({"block": frame["block"].to_numpy(), "lang": frame["lang"].to_numpy(), "level": level, "part": frame["part"].to_numpy()} | {k: np.split(v, cuts) for k, v in sent.items()})
    out["passed"] = [int((t * c).sum()) for t, c in zip(out["tables"], out["chief"], strict=True)]
    return out


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, chance: np.random.Generator) -> np.ndarray:
    """Tables that so many customers of one dish take, one dish per place.

    The first opens a table. Each later one opens another with odds ``opening``
    against the customers seated less a discount for each table. From the 16th on,
    customers come in groups that double in size.
    """
    tables = np.minimum(customers, 1).astype(float)
    seated = 1
    while True:
        at = np.flatnonzero(customers > seated)
        if not len(at):
            return tables
        group = 1 if seated < 16 else seated
        size = np.minimum(customers[at] - seated, group)
        middle = seated + (size - 1) / 2
        odds = opening[at] / (opening[at] + np.maximum(middle - discount * tables[at], 1e-9))
        tables[at] += chance.binomial(size, odds)
        seated += group


@dataclass(frozen=True)
class Totals:
    """Customers and tables of each language's restaurant, known words and training tokens."""

    customers: dict[str, float]
    tables: dict[str, float]
    words: float
    tokens: int = 0


def seat_words(frame: pd.DataFrame, totals: Totals) -> pd.DataFrame:
    """Gibbs seating of one part's words: for each block and word its training count, its
    share of the language's restaurant and its tables' share of the root; one row
    without a block for each language sums up tables and new words."""
    languages = sorted(frame["lang"].unique())
    code = {k: i for i, k in enumerate(languages)}
    sizes = frame["words"].map(len).to_numpy()
    words, place = np.unique(np.concatenate(frame["words"].to_numpy()), return_inverse=True)
    pair, own = np.unique(place * len(languages) + np.repeat(frame["lang"].map(code).to_numpy(), sizes), return_inverse=True)
    word, language = pair // len(languages), pair % len(languages)
    customers, inside, laid = (np.bincount(own, np.concatenate(frame[c].to_numpy()), len(pair)).astype(np.int64) for c in ("customers", "inside", "laid"))
    known = np.bincount(place, np.concatenate(frame["counts"].to_numpy()), len(words)).astype(np.int64)

    discount, strength = LANGUAGE
    all_tables = sum(totals.tables.values())
    weight = np.array([strength + discount * totals.tables[k] for k in languages])[language] / (ROOT[1] + all_tables)
    chance = np.random.default_rng(abs(int(words[0])))
    tables, mean = np.minimum(customers, 1).astype(float), np.zeros(len(pair))
    for sweep in range(SWEEPS):
        for k in range(len(languages)):
            here = np.flatnonzero(language == k)
            others = np.bincount(word, tables, len(words))[word[here]] - tables[here]
            tables[here] = seat(customers[here], weight[here] * np.maximum(others - ROOT[0], 1e-6), discount, chance)
        if sweep >= BURN_IN:
            mean += tables / (SWEEPS - BURN_IN)
    local = customers - discount * mean
    root = np.maximum(np.bincount(word, mean, len(words)) - ROOT[0], 0)
    cuts = np.cumsum(sizes)[:-1]
    out = pd.DataFrame({
        "block": frame["block"].astype("Int64"), "lang": frame["lang"], "part": frame["part"],
        "known": np.split(known[place], cuts), "local": np.split(local[own].astype(np.float32), cuts),
        "root": np.split(root[place].astype(np.float32), cuts), "inside": np.split(inside[own], cuts), "laid": np.split(laid[own], cuts),
        "tables": 0.0, "new": 0,
    })
    first = np.append(True, word[1:] != word[:-1]) & (known[word] > 0)
    sums = pd.DataFrame({
        "block": pd.array([None] * len(languages), dtype="Int64"), "lang": languages, "part": frame["part"].iloc[0],
        "tables": np.bincount(language, mean, len(languages)), "new": np.bincount(language, first, len(languages)).astype(np.int64),
    })
    sums["known"] = sums["local"] = sums["root"] = sums["inside"] = sums["laid"] = None
    return pd.concat([out, sums[out.columns]])


def after_contexts(block: pd.Series, words: pd.DataFrame, seated: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one preceding word, then two and so on: each token's probability by the tables
    of that restaurant, and the share that the restaurant leaves to its parent."""
    last, above = before(np.asarray(block["lengths"]))[:-1], words.sort_values("part")
    found = sequences(block, len(CONTEXTS))
    for level, (discount, strength) in enumerate(CONTEXTS, 1):
        inside, laid = (np.concatenate(above[c].to_numpy())[found[level - 1].place[last]] for c in ("inside", "laid"))
        above = seated[seated["level"] == level].sort_values("part")
        customers, tables = (np.concatenate(above[c].to_numpy()) for c in ("customers", "tables"))
        own = (customers - discount * tables)[found[level].place[:-1]]
        yield own / (strength + inside), (strength + discount * laid) / (strength + inside)


def read_block(block: pd.Series, seated: pd.DataFrame, totals: Totals, contexts: Iterable[tuple[np.ndarray, np.ndarray]] = ()) -> pd.DataFrame:
    """Scores of a block's texts; ``contexts`` as ``after_contexts`` gives them."""
    seated = seated.sort_values("part")
    known, local, root = (np.concatenate(seated[c].to_numpy()) for c in ("known", "local", "root"))
    count, all_tables = totals.tokens, sum(totals.tables.values())
    customers, language_tables = totals.customers.get(block["lang"], 0.0), totals.tables.get(block["lang"], 0.0)
    parent = np.where(known > 0, root, ROOT[1] + ROOT[0] * totals.words) / (ROOT[1] + all_tables)
    discount, strength = LANGUAGE
    likely = (local + (strength + discount * language_tables) * parent) / (strength + customers)
    base = np.log10((known + 0.5) / (count + 0.5 * (totals.words + 1)))

    place, lengths = block["places"], block["lengths"]
    chance = likely[place]
    for own, left in contexts:
        chance = own + left * chance
    start = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(lengths)), lengths)
    before = np.arange(len(place)) - start[text]  # tokens of the text read so far
    dish = np.where(known > 0, np.arange(len(known)), len(known))[place]  # all new words are one event
    same = text * np.int64(len(known) + 1) + dish
    order = np.argsort(same, kind="stable")
    fresh = np.append(True, same[order][1:] != same[order][:-1])
    earlier = np.empty(len(place), np.int64)
    earlier[order] = np.arange(len(place)) - np.maximum.accumulate(np.where(fresh, np.arange(len(place)), 0))
    opened = np.cumsum(earlier == 0) - (earlier == 0)
    opened = opened - opened[start][text]
    discount, strength = DOCUMENT
    p = (np.maximum(earlier - discount, 0) + (strength + discount * opened) * chance) / (strength + before)
    return pd.DataFrame({
        "id": block["ids"], "n_tokens": lengths, "n_known": np.add.reduceat((known > 0)[place].astype(np.int64), start),
        "train_tokens": count, "base_score": np.add.reduceat(base[place], start), "score": np.add.reduceat(np.log10(p), start),
    })


def asks(blocks: DataFrame, seated: DataFrame | None, level: int, parts: int, schema: str) -> DataFrame:
    """What all blocks send for their sequences with ``level`` preceding words; see ``ask``."""
    names = [field.split()[0] for field in schema.split(", ")]
    if seated is None:

        def longest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for i in range(len(frame)):  # one at a time, as arrays are large
                    yield as_bytes(ask(as_arrays(frame.iloc[i : i + 1]).iloc[0], None, level, parts)[names])

        return blocks.mapInPandas(longest, schema)
    answers = seated.select("block", "level", "part", "customers", "tables", "chief")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(lambda own, seated: as_bytes(ask(as_arrays(own).iloc[0], as_arrays(seated), level, parts)[names]), schema)


def score_texts(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    ``docs``: id, text, lang and whether the row is held out of training. Scores are
    log10 probabilities of the whole text; base_score is that of a smoothed word
    frequency model. Tokens are words between white space, A-Z lower-cased, and one
    end. A null text counts as empty, a null language as one of its own. Without training
    rows every word is new.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows_per_batch(spark, BLOCK_TEXTS)
    texts = docs.select(
        F.col("id").cast("bigint").alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
    )
    folder = f"{work_root(spark)}/language-model-{uuid.uuid4().hex}"
    blocks = kept(pack(texts), f"{folder}/blocks")
    trained, words, length = blocks.agg(F.sum("n_learned"), F.sum("n_words"), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()

    def learned_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for language, hashes, counts in zip(frame["lang"], frame["words"], frame["counts"], strict=True):
                yield pd.DataFrame({"lang": [language], "words": [unsqueezed("words", hashes)[unsqueezed("counts", counts) > 0]]})

    kinds = blocks.select("lang", "words", "counts").mapInPandas(learned_words, "lang string, words array<bigint>").select("lang", F.explode("words").alias("word"))
    types = {r[0]: float(r[1]) for r in kinds.groupBy("lang").agg(F.approx_count_distinct("word")).collect()}

    sent = "block bigint, lang string, part int, words binary, customers binary"
    contexts = ", inside binary, laid binary"
    back = "block bigint, lang string, level int, part int, customers binary, tables binary, chief binary, passed bigint"
    seated = None
    for level in range(len(CONTEXTS), -1, -1):
        parts = max(1, math.ceil((length if level else words) / PART_WORDS)) if length else 1
        schema = f"{sent}{contexts if seated is not None else ''}, {'opening binary' if level else 'counts binary'}"
        asked = asks(blocks, seated, level, parts, schema)
        if level:
            answer = back if seated is None else back + contexts
            seated = kept(asked.groupBy("part").applyInPandas(lambda frame: as_bytes(seat_sequences(level, as_arrays(frame))), answer), f"{folder}/seated-{level}")
    customers = {r[0]: float(r[1]) for r in seated.groupBy("lang").agg(F.sum("passed")).collect()}
    start = Totals(customers, {k: types.get(k, 0.0) for k in customers}, 0)
    schema = "block bigint, lang string, part int, known binary, local binary, root binary, inside binary, laid binary, tables double, new bigint"
    single = kept(asked.groupBy("part").applyInPandas(lambda frame: as_bytes(seat_words(as_arrays(frame), start)), schema), f"{folder}/seated-0")
    sums = single.where("block is null").groupBy("lang").agg(F.sum("tables"), F.sum("new")).collect()
    totals = Totals(customers, {r[0]: float(r[1]) for r in sums}, float(sum(r[2] for r in sums)), trained or 0)

    def read(blocks: pd.DataFrame, seated: pd.DataFrame) -> pd.DataFrame:
        seated = as_arrays(seated)
        block, words = as_arrays(blocks).iloc[0], seated[seated["level"] == 0]
        return read_block(block, words, totals, after_contexts(block, words, seated))

    answers = single.where("block is not null").select("block", F.lit(0).alias("level"), "part", "known", "local", "root", "inside", "laid")
    for level in range(1, len(CONTEXTS) + 1):
        longer = spark.read.parquet(f"{folder}/seated-{level}").drop("lang", "chief", "passed")
        answers = answers.unionByName(longer, allowMissingColumns=True)
    return (
        blocks.select("block", "lang", "ids", "lengths", "words", "places").groupBy("block").cogroup(answers.groupBy("block"))
        .applyInPandas(read, "id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one in five ids, by checksum, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", "lang", held_out.alias("held_out"))
    scores = score_texts(docs).withColumnRenamed("id", "doc_id")
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
