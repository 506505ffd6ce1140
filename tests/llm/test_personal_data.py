"""Fixed formats against their plain patterns, judged candidates on held-out sentences."""

from __future__ import annotations

import random
import re

from pricelens.llm import personal_data as pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            right = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m.group().split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if right:
                out.append((kind, *m.span()))
    return out


def test_fixed_formats_equal_their_patterns():
    """Random strings made up of characters that these formats use."""
    chance = random.Random(3)
    for _ in range(6000):
        text = "".join(chance.choice("aB1234567890@@..  -+()é_%") for _ in range(chance.randint(0, 60)))
        assert pii.fixed_formats(text) == plain_spans(text), text
    for text in ("4111 1111 1111 1111", "x@y.z@w.v", "0001.2.3.004", "+1 (988) 555-2485", "1.2.3.4.5.6.7.8"):
        assert pii.fixed_formats(text) == plain_spans(text)


def test_judged_candidates_on_held_out_sentences():
    x, y = pii.examples(99, 2000)
    chosen = pii.judge().probability(x) >= pii.judge().threshold
    assert y[chosen].mean() > 0.95
    assert chosen[y == 1].mean() > 0.8


def test_national_phone_numbers():
    """Invented numbers as French, German, Spanish and US texts write them, and numbers that are none."""
    private = {
        "Appelez-moi au 06 12 34 56 78 ce soir": "06 12 34 56 78", "Meine Nummer: 030 123456 bitte": "030 123456", "tel. 0171/2345678": "0171/2345678",
        "llámame al 612 345 678": "612 345 678", "see +1 (826) 555-4081 190.137.2.1": "(826) 555-4081",
    }
    for text, number in private.items():
        assert number in [text[a:b] for _, a, b in pii.find_spans([text], pii.judge())[0]], text
    for text in ("on 2024-03-15 we met", "from 1990-1995", "total 1 234 567 units", "values 1 2 3 4 5 6 7 8 9", "order 123-456-7890"):
        assert pii.find_spans([text], pii.judge()) == [[]], text


def test_spans_and_redaction(spark):
    """Invented addresses and keys."""
    texts = [None, "", "mail é a.b@c.org now", 'token = "0641917ea4e9feb9cda83477b57ac2654884f485" x', "plain words 12", "a" * 200_000 + "@"]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, spans string, n_chars long")
    rows = {r["doc_id"]: r["spans"] for r in pii.with_spans(docs).collect()}
    assert [[tuple(s) for s in rows[i]] for i in (0, 1, 4, 5)] == [[], [], [], []]
    assert [tuple(s) for s in rows[2]] == [("email", 7, 16)]
    assert [tuple(s) for s in rows[3]] == [("secret", 9, 49)]
    clean = pii.redacted(docs)
    assert clean.columns == docs.columns
    text = {r["doc_id"]: (r["text"], r["n_chars"]) for r in clean.collect()}
    assert text[0] == (None, None) and text[2] == ("mail é [email] now", 18) and text[4] == (texts[4], 14)
