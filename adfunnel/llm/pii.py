"""Finding personal data: patterns propose, checksums confirm, context decides.

Every kind has a pattern that proposes spans. Cards must pass the Luhn check
and account numbers (IBAN) the mod-97 check. Proposals that no check can settle,
such as phone numbers without a country code, need a word like "phone" nearby
to reach the required score. Addresses, cards and international numbers count
on their own evidence; context only raises their score.

Positions are code points, end exclusive. Absent and empty texts hold nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from adfunnel.llm.batches import map_batches, texts_of

# In the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "local_phone")
KINDS = BASE_KINDS + ADDED_KINDS

# Possessive repeats and look-behinds keep the search linear on long runs of digits.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b")
LOCAL_PHONE = re.compile(r"(?<![\w+.(-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}(?:[ .-][0-9]{2,4}){1,2}(?![\w-])")

# Words near a span that speak for its kind, in English, German, French and Spanish.
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|adresse|host|server|dirección", re.I),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|\btel|call|fax|mobil|telefon|téléphone|teléfono|appel|llam", re.I),
    "iban": re.compile(r"iban|account|konto|compte|cuenta|bank", re.I),
}
CONTEXT["local_phone"] = CONTEXT["phone"]
NEAR = 40  # characters on either side
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_BONUS, MIN_SCORE = 0.2, 0.5


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of each kind, in order, that pass the checks of their kind."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if mod_97(m[0]):
            yield "iban", *m.span()
    for m in LOCAL_PHONE.finditer(text):
        if 7 <= sum(c.isdigit() for c in m[0]) <= 12:
            yield "local_phone", *m.span()


class Taken:
    """Spans in text order, as starts and the furthest end up to each, so that an overlap is found by its place."""

    def __init__(self, spans: Iterable[tuple[int, int]]) -> None:
        ordered = sorted(spans)
        self.starts = [s for s, _ in ordered]
        self.ends = list(accumulate((e for _, e in ordered), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of every span, by kind as in ``KINDS``, then start."""
    found: list[tuple[str, int, int, float]] = []
    taken, last = Taken([]), ""  # by the kinds before; spans of one kind don't overlap
    for kind, start, end in proposals(text):
        near = text[max(0, start - NEAR) : start], text[end : end + NEAR]
        score = SCORES[kind] + CONTEXT_BONUS * any(map(CONTEXT[kind].search, near))
        if kind in ADDED_KINDS:
            if kind != last:
                taken, last = Taken((s, e) for _, s, e, _ in found), kind
            if score < MIN_SCORE or taken.overlaps(start, end):
                continue
        found.append((kind, start, end, score))
    return found


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of kind, start, end and score, for every document."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            spans = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t)] for t in texts_of(batch.column(1))]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(SPAN))], ["doc_id", "spans"])

        return step

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>"
    return map_batches(docs.select("doc_id", "text"), start, schema)
