"""Ids against the tokenizers library; plans against rules of packing and item-by-item best fit."""

from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelens.llm import packing


def odd_texts() -> list[str | None]:
    chance = random.Random(5)
    letters = "".join(chance.choice("abcdeéß漢字ΣÅ") for _ in range(3000))
    return [
        None, "", " ", "\n\n  x", "It's  we'LL 12 345!!", "Word, word. WORD? don't, A.B.C., été. ́x", letters,
        "<|endoftext|>", "<|ENDOFTEXT|> one<|endoftext|>, two<|startoftext|>three.", "\x1c\x1d  x 　y\tz\r\n",
        "word " * 900, "!?" * 900, "".join(map(chr, range(1, 0x3000))), "Same text", "Same text",
    ]


def test_pieces_equal_the_tokenizers_library(spark):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    got = defaultdict(list)
    for r in packing.pack_documents(docs, packing.default_tokenizer(), size=50).collect():
        got[r["doc_id"]].append(r)
    assert len(got) == len(texts)
    used = defaultdict(list)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = sorted(got[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 50)))
        for r in pieces:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert r["start"] == r["piece"] * 50 and len(part) == min(50, len(ids) - r["start"])
            assert r["ids_crc32"] == crc32(np.array(part, "<u4").tobytes())
            used[r["sequence_id"]].append((r["offset"], r["length"]))
    check_sequences(used, 50)


def check_sequences(used: dict, size: int) -> None:
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size


def best_fit(lengths: list[int], size: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else size
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_best_fit_piece_by_piece(seed):
    chance = random.Random(seed)
    size = chance.choice([7, 30, 100])
    counts = {chance.randint(1, size): chance.choice([1, 2, 9, 40]) for _ in range(chance.randint(1, 25))}
    runs = packing.plan_slots(counts, size).tolist()
    used = defaultdict(list)
    for length, total in counts.items():
        own = sorted(r for r in runs if r[0] == length)
        for (_, rank, first, each, offset), after in zip(own, [*(r[1] for r in own[1:]), total], strict=True):
            for i in range(after - rank):
                used[first + i // each].append((offset + i % each * length, length))
    assert sum(map(len, used.values())) == sum(counts.values())
    check_sequences(used, size)
    assert len(used) == best_fit([n for n, c in counts.items() for _ in range(c)], size)


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (2**60 + 1, "b c")], "doc_id long, text string")
    rows = packing.pack_documents(docs, packing.default_tokenizer()).collect()
    assert sorted((r["doc_id"] or 0, r["length"], r["sequence_id"]) for r in rows) == [(0, 2, 0), (0, 2, 0), (2**60 + 1, 3, 0)]
    assert sorted(r["offset"] for r in rows) == [0, 3, 5]
    assert packing.pack_documents(docs.limit(0), packing.default_tokenizer()).count() == 0
