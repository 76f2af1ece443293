"""Find personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

E-mail and IP addresses, payment cards and international phone numbers count
wherever their pattern and check hold. Bank accounts (IBAN) need a right
check number. Phone and social security numbers in national notation look
like many other numbers, so they count only beside a word that names them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm.common import documents

BASE_KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds keep long runs of digits from being tried at every digit; no match begins inside one.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: How long account numbers are in each country.
IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
NATIONAL = re.compile(r"(?<![0-9+(.-])\(?[0-9]{3,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9-])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: What each kind scores by itself, and the words within ``NEAR`` characters of it that add ``CONTEXT``.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_phone": 0.3, "ssn": 0.3}
WORDS = {
    "email": r"e-?mail|contact|write", "ip": r"\bip\b|address|host|server", "card": r"card|visa|credit|pay",
    "phone": r"phone|tel|call|mobile|fax", "iban": r"iban|account|bank",
    "national_phone": r"phone|\btel|\bcall\b|mobile|\bfax\b", "ssn": r"\bssn\b|social security",
}
NAMED = {kind: re.compile(words, re.IGNORECASE) for kind, words in WORDS.items()}
NEAR, CONTEXT, REPORTED = 40, 0.4, 0.5

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def luhn(digits: str) -> bool:
    """The check of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The check of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @: as much before it as may belong to a name, then a domain with a dot."""
    past = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > past and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            past = domain.end()
        at = text.find("@", max(at + 1, past))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with a right check number, without the words in capitals or numbers that may follow.

    One ends after as many characters as its country prescribes; for other countries, at the last blank where the check holds.
    """
    m = IBAN.search(text)
    while m:
        ends = [*(i for i, c in enumerate(m[0]) if c == " "), len(m[0])]
        length = IBAN_LENGTHS.get(m[0][:2])
        end = next((m.start() + e for e in reversed(ends) if 15 <= len(a := m[0][:e].replace(" ", "")) <= 34
                    and length in (None, len(a)) and mod97(a)), None)
        if end:
            yield m.start(), end
        m = IBAN.search(text, end or m.start() + 4)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and check hold, kind by kind."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(int(p[-3:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end
    for kind, pattern in (("national_phone", NATIONAL), ("ssn", SSN)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def scored_spans(text: str | None) -> list[dict]:
    """All spans of one text that score ``REPORTED`` or more, with their scores."""
    found = []
    for kind, start, end in candidates(text or ""):
        near = NAMED[kind].search(text, max(0, start - NEAR), start) or NAMED[kind].search(text, end, end + NEAR)
        score = SCORES[kind] + CONTEXT * bool(near)
        if score >= REPORTED:
            found.append({"kind": kind, "start": start, "end": end, "score": min(score, 1.0)})
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) for every row of ``docs``.

    Positions are code points, the end exclusive; spans of different kinds
    may overlap. Null and empty texts have no spans. Texts are searched whole.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 500):
                part = b.slice(i, 500)
                spans = pa.array([scored_spans(t.as_py()) for t in part["text"]], SPANS)
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), spans], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the base kinds and all spans found in every document."""
    found = find_personal_data(documents(spark, data_dir, "doc_id", "text"))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(said(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
                        said(F.col("spans")).alias("spans"))
