"""Find personal data: patterns propose, checksums confirm, context weighs.

E-mail and IP addresses, payment cards and international phone numbers are
reported whenever their pattern and check hold. Bank account numbers must pass
the mod-97 check. National phone and identity numbers have no checksum and are
reported only if words near them say what they are. Each span has a score from
0 to 1: what its pattern and checks are worth, raised by such words nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table

#: Kinds in the order in which spans with one start are listed; the first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "identity")
BASE_KINDS = KINDS[:4]
#: Characters before and after a span that are searched for context words, and the words' worth.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.3
MIN_SCORE = 0.6

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of a bank account number, by its country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?(0[0-9]++)(\)?)((?:[ /-][0-9]{2,}+|(?<=\))[0-9]{2,}+)*+)(?![0-9.-])")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write to)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|login)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|payment|expires)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|cell)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|telefon|t[ée]l[ée]phone|call|mobile|fax|cell)\b", re.I),
    "identity": re.compile(r"\b(?:ssn|social security|identity|tax)\b", re.I),
}


class Span(NamedTuple):
    """A find at code points ``start`` to ``end`` (exclusive)."""

    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ outwards, which takes linear time on any text.
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))
        free = max(free, text.rfind("@", 0, at) + 1 if at > 0 else 0)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while m := _IBAN.search(text, at):
        # Words in capitals and numbers may follow the account; a country not listed has all of them checked.
        length, end = _IBAN_LENGTHS.get(m[0][:2]), m.end()
        places = [i for i in range(*m.span()) if text[i] != " "]
        if length and length <= len(places):
            end = places[length - 1] + 1
        if (not length or length <= len(places)) and mod_97(text[m.start() : end].replace(" ", "")):
            yield m.start(), end
            at = end
        else:
            # What only looks like the start of an account may stand before one.
            at = m.start() + 1


def _proposed(text: str) -> Iterator[tuple[int, int, str, float]]:
    for start, end in _emails(text):
        yield start, end, "email", 0.9
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            yield *m.span(), "ip", 0.6
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield *m.span(), "card", 0.7
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield *m.span(), "phone", 0.7
    for start, end in _accounts(text):
        yield start, end, "iban", 0.9
    for m in _LOCAL_PHONE.finditer(text):
        # An area code in brackets has at most five digits, and up to five groups follow it.
        if 9 <= sum(c.isdigit() for c in m[0]) <= 12 and (len(m[1]) <= 5 or not m[2]) and len(re.findall("[0-9]+", m[3])) <= 5:
            yield *m.span(), "local_phone", 0.4
    for m in _IDENTITY.finditer(text):
        yield *m.span(), "identity", 0.4


def personal_spans(text: str | None) -> list[Span]:
    """Personal data in one text, sorted by start; a null text has none.

    Spans of the first four kinds are all kept. Others need a score of 0.6 and
    may not overlap those.
    """
    if not text:
        return []
    spans: list[Span] = []
    for start, end, kind, score in _proposed(text):
        around = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
        score = min(1.0, score + (CONTEXT_BONUS if _CONTEXT[kind].search(around) else 0.0))
        spans.append(Span(start, end, kind, score))
    kept = [s for s in spans if s.kind in BASE_KINDS]
    taken = sorted((s.start, s.end) for s in kept)
    for span in spans:
        if span.kind not in BASE_KINDS and span.score >= MIN_SCORE and not any(a < span.end and span.start < b for a, b in taken):
            kept.append(span)
    return sorted(kept, key=lambda s: (s.start, KINDS.index(s.kind)))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in the whole text of each row of ``docs``.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row per
    row, repeated ones too: doc_id and found, an array of start, end, kind and
    score. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in personal_spans(text)] for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, found_type)], ["doc_id", "found"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, found array<struct<start:bigint,end:bigint,kind:string,score:double>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find the personal data in every document."""
    found = with_personal_data(read_table(spark, folder, "documents", "doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.expr(f"size(filter(found, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = joined(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
