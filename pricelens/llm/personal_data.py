"""Finds personal data and secrets in whole texts and redacts them.

Fixed formats (e-mail and IP addresses, card and phone numbers) are always found.
Beside them, generous patterns propose further candidates, which may overlap:
long mixed tokens that may be keys or passwords, runs of digits in any grouping that
may be phone or identity numbers, and e-mail addresses in words. Boosted trees judge each candidate
by its format and by the words before it; a threshold calibrated for precision
selects the spans to redact. The trees learn from sentences composed for this
purpose, so they need no corpus and are the same in every run.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.boosting import Boosted, boost, calibrated
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

#: All kinds of spans in output order; the first four have fixed formats.
KINDS = ("email", "ip", "card", "phone", "secret", "number", "written_email")

Span = tuple[str, int, int]

# Each pattern finds what its plain form would, without trying again inside a run that failed.
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the card number checksum."""
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def local_start(text: str, at: int, floor: int) -> int:
    """Where the run of local-part characters before ``at`` begins, not before ``floor``."""
    reach = 64
    while True:
        low = max(floor, at - reach)
        start = LOCAL_PART.search(text[low:at]).start() + low
        if start > low or low == floor:
            return start
        reach *= 4


def emails(text: str) -> Iterator[Span]:
    last = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = local_start(text, at, last) if domain else at
        if start < at:
            last = domain.end()
            yield "email", start, last
        at = text.find("@", max(at + 1, last))


def fixed_formats(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers; of each kind none overlap."""
    spans = list(emails(text))
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m.group())) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
                spans.append(("phone", *m.span()))
    return spans


MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{10,}+")
#: Three groups of digits, also beside further numbers, and runs of 7 to 15 digits in any grouping.
GROUPED = re.compile(r"(?<![A-Za-z0-9.+-])\(?[0-9]{2,4}\)?[ ./-][0-9]{2,4}[ ./-][0-9]{3,5}(?![A-Za-z0-9-])")
DIGITS = re.compile(r"(?<![A-Za-z0-9.+-])\(?[0-9](?:[ ./()-]{0,3}[0-9]){6,14}+(?![A-Za-z0-9-])")
WRITTEN = re.compile(r"(?: at | ?[(\[]at[)\]] ?)[A-Za-z0-9-]{1,63}(?: dot | ?[(\[]dot[)\]] ?)[A-Za-z]{2,12}\b")


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data or secrets; they may overlap."""
    spans = [("secret", *m.span()) for m in MIXED.finditer(text)]
    spans += sorted({("number", *m.span()) for pattern in (GROUPED, DIGITS) for m in pattern.finditer(text)})
    for m in WRITTEN.finditer(text):
        start = local_start(text, m.start(), 0)
        if start < m.start():
            spans.append(("written_email", start, m.end()))
    return spans


CONTEXTS = (
    re.compile(r"pass(?:word|wd|phrase)?\b|secret|token|\bkey|api|auth|credential|login", re.I),
    re.compile(r"call|phone|\btel|mobile|cell|\bfax|contact|reach|text me|t[ée]l[ée]ph|appel|joindre|portable|anruf|\bruf|handy|erreich|kontakt|ll[áa]m|m[óo]vil", re.I),
    re.compile(r"\bssn|social|passport|licen[cs]e n|tax|national|insurance|identity|account|s[ée]curit|ausweis|steuer|seguridad|\bdni", re.I),
    re.compile(r"mail|write to|address|send", re.I),
    re.compile(r"order|part|version|page|date|model|item|invoice|build|release|isbn|published|commande|article|facture|bestell|rechnung|datum|seite|pedido|factura|fecha|total|summe", re.I),
)


DATE = re.compile(r"(?:19|20)[0-9]{2}[ ./-]?(?:[01]?[0-9][ ./-]?[0-3]?[0-9]|(?:19|20)[0-9]{2})\b|[0-3]?[0-9][ ./-][0-3]?[0-9][ ./-](?:19|20)[0-9]{2}\b")


def describe(text: str, span: Span) -> list[float]:
    """Features of a candidate: its format and the words before it."""
    kind, start, end = span
    found, before = text[start:end], text[max(0, start - 30) : start]
    n = len(found)
    classes = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in found]
    changes = sum(a != b for a, b in zip(classes, classes[1:], strict=False))
    return [
        KINDS.index(kind), min(n, 200), classes.count("d"), classes.count("d") / n, classes.count("u") / n, classes.count("l") / n,
        classes.count("s") / n, changes / n, len(set(found)) / min(n, 64),
        all(c in "0123456789abcdef" for c in found), before.rstrip()[-1:] in ("=", ":", '"', "'"),
        max(map(len, re.findall("[a-z]+", found)), default=0), "/" in found,
        found.lstrip("(")[:1] == "0", len(groups := re.findall("[0-9]+", found)), max(map(len, groups), default=0), bool(DATE.match(found)), *[bool(c.search(before)) for c in CONTEXTS],
    ]


def composed(chance: random.Random) -> tuple[str, tuple[int, int] | None]:
    """A made-up sentence and where it holds something private, if it does."""
    pick = lambda letters, n: "".join(chance.choice(letters) for _ in range(n))
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = lambda: pick(lower, chance.randint(2, 9))
    filler = lambda: " ".join(word() for _ in range(chance.randint(2, 6)))
    number = "-".join(pick(digits, n) for n in chance.choice([(3, 3, 4), (3, 2, 4)]))
    first = "0" + pick(digits[1:], 1)
    national = chance.choice([
        " ".join([first, *(pick(digits, 2) for _ in range(4))]), ".".join([first, *(pick(digits, 2) for _ in range(4))]),
        f"{first}{pick(digits, chance.randint(1, 3))}{chance.choice([' ', '/', '-', ' / '])}{pick(digits, chance.randint(5, 8))}",
        f"({first}{pick(digits, 1)}) {pick(digits, 3)} {pick(digits, 4)}", first + pick(digits, chance.randint(7, 9)),
    ])
    spanish = " ".join([chance.choice("679") + pick(digits, 2), pick(digits, 3), pick(digits, 3)])
    phone = ["call me at ", "phone: ", "tel. ", "téléphone : ", "appelez le ", "mon portable est le ", "telefon: ", "ruf mich an unter ", "meine handynummer ist ", "teléfono: ", "llámame al ", "mi móvil es "]
    private = [
        (chance.choice([*phone, ""]), national),
        ("+1 ", f"({pick(digits, 3)}) {pick(digits, 3)}-{pick(digits, 4)}"),
        (chance.choice(phone), chance.choice([spanish, pick(digits[1:], 3) + "-" + pick(digits, 4), national])),
        ("", chance.choice(["AKIA", "ASIA", "ghp_", "sk-", "xoxb-"]) + pick(upper + digits, chance.randint(16, 36))),
        (chance.choice(["password=", "token = \"", "api_key: ", "secret=", ""]), pick("abcdef" + digits, chance.choice([18, 32, 40, 64]))),
        (chance.choice(["password=", "passwd: ", "auth token ", ""]), pick(upper + lower + digits, chance.randint(14, 40))),
        (chance.choice(["call me at ", "phone: ", "my mobile is ", "ssn ", "social security number ", "contact "]), number),
        (chance.choice(["write to ", "mail me: ", "", "send it to "]), f"{word()}{chance.choice([' at ', ' (at) ', '[at]'])}{word()}{chance.choice([' dot ', ' (dot) ', '[dot]'])}{chance.choice(['com', 'org', 'net', 'de'])}"),
    ]
    public = [
        (chance.choice(["on ", "published ", "date: ", ""]), f"20{pick(digits, 2)}-0{chance.randint(1, 9)}-{chance.randint(10, 28)}"),
        (chance.choice(["order ", "part ", "item no. ", "invoice ", "isbn ", "", "build "]), number),
        (chance.choice(["see ", "file ", "", "model "]), "_".join([word(), word(), "v" + pick(digits, 1)])),
        (chance.choice(["see ", "the ", ""]), f"{word()}-{word()}-{pick(digits, chance.randint(1, 4))}"),
        (chance.choice(["path ", ""]), f"/{word()}/{word()}/{word()}{pick(digits, 1)}"),
        (chance.choice(["in ", "total ", ""]), chance.choice(["0", ""]) + pick(digits, chance.randint(11, 19))),
        (chance.choice(["in ", "total ", "from ", ""]), chance.choice([f"19{pick(digits, 2)}-20{pick(digits, 2)}", f"{chance.randint(10, 28)}.0{chance.randint(1, 9)}.20{pick(digits, 2)}", f"{chance.randint(10, 28)}/{chance.randint(10, 12)}/19{pick(digits, 2)}"])),
        (chance.choice(["total ", "about ", "environ ", "etwa ", "unos ", ""]), chance.choice(" .").join([str(chance.randint(1, 999)), *(pick(digits, 3) for _ in range(chance.randint(2, 3)))])),
        (chance.choice(["numbers ", "rows ", ""]), " ".join(str(chance.randint(1, 99)) for _ in range(chance.randint(5, 7)))),
        (chance.choice(["order ", "commande ", "bestellung ", "pedido ", "article ", "rechnung "]), chance.choice([spanish, pick(digits, chance.randint(7, 12))])),
        ("", word() + word() + pick(digits, chance.randint(1, 4))),
        ("stay ", f"{word()} at {word()} dot {word()}"),
    ]
    is_private = chance.random() < 0.5
    lead, value = chance.choice(private if is_private else public)
    before = f"{filler()} {lead}"
    return f"{before}{value} {filler()}", (len(before), len(before) + len(value)) if is_private else None


def examples(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and truth of the candidates in ``count`` composed sentences."""
    chance, x, y = random.Random(seed), [], []
    for _ in range(count):
        text, private = composed(chance)
        for span in candidates(text):
            x.append(describe(text, span))
            y.append(private is not None and span[1] < private[1] and private[0] < span[2])
    return np.array(x, dtype=float), np.array(y, dtype=float)


@lru_cache(maxsize=2)
def judge(precision: float = 0.98) -> Boosted:
    """The fitted trees; the threshold keeps ``precision`` on sentences not used in the fit."""
    return calibrated(boost(*examples(1, 4000)), *examples(2, 2000), precision)


def find_spans(texts: list[str], model: Boosted) -> list[list[Span]]:
    """Spans to redact in each text, by kind, then start.

    All fixed-format spans stay. Of the other candidates those at or above the
    threshold are taken, best first, if they do not overlap a span already taken.
    """
    spans = [fixed_formats(t) for t in texts]
    proposed = [(i, s) for i, t in enumerate(texts) for s in candidates(t)]
    if proposed:
        p = model.probability(np.array([describe(texts[i], s) for i, s in proposed], dtype=float))
        for j in sorted(np.flatnonzero(p >= model.threshold), key=lambda j: (proposed[j][0], -p[j], proposed[j][1][1:])):
            i, (kind, start, end) = proposed[j]
            if all(end <= a or start >= b for _, a, b in spans[i]):
                spans[i].append((kind, start, end))
    return [sorted(s, key=lambda x: (KINDS.index(x[0]), x[1])) for s in spans]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def with_spans(docs: DataFrame, text_col: str = "text", name: str = "spans") -> DataFrame:
    """Add the spans of personal data in code points, ``end`` exclusive; none for a null text."""
    ship_package(docs.sparkSession)
    model = judge()

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = find_spans([t or "" for t in texts], model)
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found], dtype=object)

    return docs.withColumn(name, spans(F.col(text_col)))


def redact_text(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced and ``n_chars`` counted anew."""
    ship_package(docs.sparkSession)
    model = judge()

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            known = [t or "" for t in texts]
            found = find_spans(known, model)
            yield pd.Series([None if t is None else redact_text(t, s) for t, s in zip(texts, found, strict=True)], dtype=object)

    out = docs.withColumn("text", clean(F.col("text")))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = with_spans(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    fixed = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))
    return found.select(
        "doc_id",
        *[count(k) for k in KINDS[:4]],
        F.sha2(F.concat_ws(",", F.transform(fixed, place)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("spans", place)).alias("spans"),
    )


def redact_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts; every document stays."""
    return redacted(docs)
