"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Every text is searched whole. Four base kinds are decided by pattern and
checksum alone, so their spans never depend on the surroundings:

* ``email``: an address with a dotted domain
* ``ip``: four dotted numbers, each at most 255
* ``card``: 14 to 19 digits, single spaces or hyphens allowed, that pass the Luhn check
* ``phone``: a ``+`` and 10 to 15 digits with usual separators

Two more kinds need support. ``iban`` must pass the mod-97 check. ``local_phone``
(7 to 15 digits in groups, without ``+``) has no checksum, so it is reported only
if its score reaches the threshold, which takes a word like "phone" or "call"
close to it. Spans of these kinds never overlap a base span.

Each span carries a score from 0 to 1: a start value for its kind, raised by
supporting words within ``CONTEXT_CHARS`` before or after it and lowered by
words such as "example" or "order".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barvault.llm.storage import table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
CONTEXT_CHARS = 40
THRESHOLD = 0.5
# The shortest account numbers have this many letters and digits.
IBAN_CHARS = 15

# Every kind but email holds a digit, which most texts don't.
# Domain part with its @; the local part is the run of LOCAL characters before it.
_DIGIT = re.compile(r"[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number starts where no digit stands before it, so a long run of digits is read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.,-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20-])[0-9]{2,5}(?:[\x20-][0-9]{2,5}){0,3}(?![0-9.,]*[0-9])")

# Score of a confirmed span of each kind with no telling word near it.
_START = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "local_phone": 0.3}
# Words near a span that speak for its kind.
_FOR = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|login|server)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax|whatsapp)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer|konto)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax|whatsapp)\b", re.I),
}
# Words near a span that speak against personal data of any kind.
_AGAINST = re.compile(r"\b(?:example|sample|dummy|version|order|invoice|isbn|serial)\b", re.I)
_STEP = 0.3

Span = tuple[int, int, str, float]


def luhn(digits: str) -> bool:
    """Whether a string of digits passes the Luhn check."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number (letters and digits, no spaces) passes the ISO 7064 mod-97 check."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their check. A match may run on into the next words, so it is also tried up to each space in it."""
    at = 0
    while m := _IBAN.search(text, at):
        start, end = m.span()
        at = start + 1
        while len(number := text[start:end].replace(" ", "")) >= IBAN_CHARS:
            if mod97(number):
                yield start, end
                at = end
                break
            end = max(start, text.rfind(" ", start, end))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the base kinds, by start, then in the order of BASE_KINDS."""
    found = [(start, end, 0) for start, end in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return [(start, end, "email") for start, end, _ in found]
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    found.sort(key=lambda span: (span[0], span[2]))
    return [(start, end, BASE_KINDS[kind]) for start, end, kind in found]


def _score(text: str, start: int, end: int, kind: str) -> float:
    near = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
    score = _START[kind] + _STEP * bool(_FOR[kind].search(near)) - _STEP * bool(_AGAINST.search(near))
    return min(1.0, max(0.0, round(score, 2)))


def find_spans(text: str) -> list[Span]:
    """(start, end, kind, score) of all personal data in ``text``, in code points, end exclusive."""
    base = base_spans(text)
    found = [(start, end, kind, _score(text, start, end, kind)) for start, end, kind in base]
    taken = [(start, end) for start, end, _ in base]
    local_phones = (m.span() for m in _LOCAL_PHONE.finditer(text))
    for kind, places in (("iban", _ibans(text)), ("local_phone", local_phones)) if _DIGIT.search(text) else ():
        for start, end in places:
            if any(start < e and s < end for s, e in taken):
                continue
            if kind == "local_phone" and not 7 <= len(_digits(text[start:end])) <= 15:
                continue
            score = _score(text, start, end, kind)
            if score >= THRESHOLD:
                found.append((start, end, kind, score))
                taken.append((start, end))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


SPANS = T.ArrayType(
    T.StructType()
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("kind", T.StringType())
    .add("score", T.DoubleType())
)


@F.pandas_udf(SPANS)
def personal_data_spans(texts: pd.Series) -> pd.Series:
    """The spans of personal data in each text; a null or empty text has none."""
    return texts.map(
        lambda text: [dict(zip(("start", "end", "kind", "score"), s)) for s in find_spans(text)] if text else []
    )


def mask(text: str) -> str:
    """``text`` with every span of personal data replaced by its kind, such as ``[EMAIL]``."""
    parts, done = [], 0
    for start, end, kind, _ in find_spans(text):
        if end > done:
            parts += [text[done : max(done, start)], f"[{kind.upper()}]"]
            done = end
    return "".join(parts) + text[done:]


@F.pandas_udf(T.StringType())
def masked(texts: pd.Series) -> pd.Series:
    """Each text without its personal data; null stays null."""
    return texts.map(mask, na_action="ignore")


def with_personal_data(docs: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """``docs`` with the array of spans found in column ``text`` (null or empty: none) in column ``into``.

    All other columns stay; a column already named ``into`` is replaced. Repeated
    rows each get their own spans.
    """
    return docs.withColumn(into, personal_data_spans(F.col(text)))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` masked. Nulls and clean texts stay as they are."""
    return docs.withColumn(text, masked(F.col(text)))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """What personal data each document holds: counts by base kind, a digest of the base spans, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = with_personal_data(docs).select("doc_id", "pii")

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("pii", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("pii")).alias("spans"),
        F.transform("pii", lambda s: s["score"]).alias("scores"),
    )
