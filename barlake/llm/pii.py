"""Personal data in texts: spans of e-mail addresses, network addresses, card, phone and account numbers.

Regular expressions propose spans. A validator confirms them: parts of at most 255 for
network addresses, the Luhn sum for cards, the number of digits for phones, the
remainder modulo 97 for bank accounts (IBAN), which have one length in each country. Every
kind starts from a score of its own, which context words on either side such as "card" or "call" raise; a national identity number has
so weak a form that only a context word lifts it over the threshold.

Spans of one kind don't overlap; spans of two kinds may. Offsets count code points, the
end is exclusive. A null or empty text has no spans. Every text is read whole, and
repeated texts are read and returned each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import release_memory

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
#: Kinds that are reported whatever stands around them.
BASE_KINDS = KINDS[:4]
THRESHOLD = 0.5
#: Characters before and after a span in which context words count.
CONTEXT = 48
#: Texts that are Python strings at the same time.
_AT_ONCE = 256

_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
_BONUS = 0.3
_CONTEXT_WORDS = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write to)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit)\b", re.I),
    "phone": re.compile(r"\b(?:phone|call|tel|mobile|fax)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|tax id)\b", re.I),
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always begins where a run of digits does; saying so keeps long runs from being tried at each digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
#: Characters of an account number by country, without spaces.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR",
        27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = str.maketrans("", "", " ().+-")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of payment cards."""
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(_DOUBLED[d] for d in numbers[1::2])) % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether an account number leaves 1 when divided by 97, its letters read as 10 to 35."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Valid account numbers. Upper-case words and numbers may follow one, so the country's length is tried before the longest match."""
    at = 0
    while m := _IBAN.search(text, at):
        start, at = m.start(), m.start() + 4
        ends = [e for e in range(m.end(), start + 14, -1) if text[e - 1] != " " and not (text[e : e + 1].isascii() and text[e : e + 1].isalnum())]
        sizes = {e: e - start - text.count(" ", start, e) for e in ends}
        length = _IBAN_LENGTHS.get(text[start : start + 2])
        for end in [*(e for e in ends if sizes[e] == length), *ends[:1]]:
            if sizes[end] >= 15 and iban_valid(text[start:end]):
                yield start, end
                at = end
                break


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and a domain with a dot, found from the @ outwards."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind."""
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = m[0].translate(_NOT_DIGITS) if len(m[0]) < 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(m[0].translate(_NOT_DIGITS)) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end()


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of the text's personal data, by start and then by kind."""
    found = []
    for kind, start, end in _candidates(text):
        words = _CONTEXT_WORDS[kind]
        near = words.search(text, max(0, start - CONTEXT), start) or words.search(text, end, end + CONTEXT)
        score = min(1.0, _SCORES[kind] + (_BONUS if near else 0.0))
        if kind in BASE_KINDS or score >= THRESHOLD:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def _span_batch(texts: pa.Array) -> pa.Array:
    names = [f.name for f in _SPAN]
    return pa.array([[dict(zip(names, s)) for s in personal_spans(t or "")] for t in texts.to_pylist()], pa.list_(_SPAN))


def find_spans(text: Column) -> Column:
    """The personal data of each text: an array of kind, start, end and score."""
    return F.arrow_udf(_span_batch, "array<struct<kind: string, start: bigint, end: bigint, score: double>>")(text)


def _redacted(text: str | None) -> str | None:
    if not text:
        return text
    parts, done = [], 0
    for kind, start, end, _ in personal_spans(text):
        if end > done:
            parts += [text[done:start], f"<{kind.upper()}>"] if start >= done else []
            done = end
    return "".join(parts) + text[done:]


def _redacted_batch(texts: pa.Array) -> pa.Array:
    parts = [pa.array([_redacted(t) for t in texts[at : at + _AT_ONCE].to_pylist()], pa.string()) for at in range(0, len(texts), _AT_ONCE)]
    redacted = pa.concat_arrays(parts) if parts else pa.array([], pa.string())
    parts.clear()
    release_memory()
    return redacted


def redact_text(text: Column) -> Column:
    """Each text with its personal data replaced by the kind's name, as ``<EMAIL>``; null stays null."""
    return F.arrow_udf(_redacted_batch, "string")(text)


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document, its id and the array ``found`` of its spans."""
    return documents.select(F.col(doc_id), find_spans(F.col(text)).alias("found"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
