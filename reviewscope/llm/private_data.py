"""Find personal data in texts: patterns propose spans, checksums and nearby words decide.

Mail and IP addresses, card numbers (Luhn) and international phone numbers need
no context. Every other span has a score: its pattern gives a part, a passed check
(mod-97 for account numbers) and a fitting word just before it, such as "iban",
raise it, and words of other numbers, such as "invoice", lower it. It counts from
``LEAST`` on, so one of check and fitting word is enough.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.frames import free_name, map_texts
from reviewscope.llm.words import Texts

Span = tuple[int, int, int]  # start, kind, end

KINDS = ("email", "ip", "card", "phone", "account", "national_phone", "identity_number", "access_key")
BASE_KINDS = 4

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What adds up to a span's score, and the score from which on it counts.
BY_PATTERN, BY_CHECK, BY_WORD, BY_OTHER_WORD, LEAST = 0.4, 0.5, 0.4, -0.1, 0.65
_OTHER_WORD = re.compile(r"(?i)\b(?:invoice|order|isbn|tracking|version|serial)\b")

#: Kind, pattern and fitting words of numbers that have no check.
_WITH_WORD = (
    (5, re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"), re.compile(r"(?i)\b(?:phone|tel|telephone|mobile|fax|call)\b")),
    (6, re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), re.compile(r"(?i)\b(?:ssn|social security|identity number)\b")),
)
_NEAR = 40

#: Looks ahead only, so that an account number right after another candidate is a candidate too.
_ACCOUNT = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)\b)")
_ACCOUNT_WORD = re.compile(r"(?i)\b(?:iban|account|konto|compte|cuenta)")
#: Characters of an account number in each country.
_ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: A word, what separates it from the key, and the whole key; a final dot ends the sentence.
_KEY = re.compile(r"(?i)(?:\b|_)(?:token|secret|password|key)\b\W{1,5}?([A-Z0-9_/+][A-Z0-9_/+.=-]{18,}[A-Z0-9_/+=-])", re.ASCII)
_KEY_WORD = re.compile(r"(?i)(?:\b|_)(?:token|secret|password|key)\b")
_DIGIT = re.compile(r"[0-9]")
_LONGEST_WORD = len("_password") + 5


def passes_luhn(digits: str) -> bool:
    """Luhn's check: every second digit from the right doubled, digit sums add up to a multiple of 10."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The account number check: country and check digits moved to the end, letters as 10 to 35, remainder 1."""
    plain = account.replace(" ", "")
    return int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> list[Span]:
    """Walks left from each @, so long runs without one cost nothing."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    return found


def _account_end(candidate: str) -> int:
    """Where the candidate reaches its country's length, if a word ends there, or else its whole length."""
    wanted = _ACCOUNT_LENGTHS.get(candidate[:2], 0)
    ends = [i for i, x in enumerate(candidate, 1) if x != " "][wanted - 1:wanted] if wanted else []
    return ends[0] if ends and candidate[ends[0]:ends[0] + 1] in ("", " ") else len(candidate)


def score(text: str, start: int, word: re.Pattern, checked: bool = False) -> float:
    """The score of a span that starts at ``start``, from its check and the words just before it."""
    before = max(0, start - _NEAR), start
    return BY_PATTERN + BY_CHECK * checked + BY_WORD * bool(word.search(text, *before)) + BY_OTHER_WORD * bool(_OTHER_WORD.search(text, *before))


def _accounts(text: str) -> list[Span]:
    """Account numbers that score high enough, those that pass their check first."""
    passed, others = [], []
    for m in _ACCOUNT.finditer(text):
        start, own = m.start(), _account_end(m[1])
        good = next((end for end in sorted({own, len(m[1])}) if passes_mod97(m[1][:end])), None)
        if score(text, start, _ACCOUNT_WORD, bool(good)) >= LEAST:
            (passed if good else others).append((start, 4, start + (good or own)))
    return passed + others


def _keys(text: str) -> list[Span]:
    """Access keys: whole runs of key characters with a digit after a fitting word."""
    found, match = [], _KEY.search(text)
    while match:
        at = match.end(1)
        if _DIGIT.search(match[1]) and score(text, match.start(1), _KEY_WORD) >= LEAST:
            found.append((match.start(1), 7, at))
        else:
            at -= _LONGEST_WORD  # the run may end in a word that a key follows
        match = _KEY.search(text, at)
    return found


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans that need no context, and the others that scored high enough, each in order."""
    base = _emails(text)
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split(".")):
            base.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            base.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(x.isdigit() for x in m[0]) <= 15:
            base.append((m.start(), 3, m.end()))
    more: list[Span] = []

    def add(start: int, kind: int, end: int, around: bool) -> None:
        """Adds a span that is apart from the others; one ``around`` may begin before a base span, as digits in it can look like a card."""
        if all(end <= a or b <= start or (around and start < a) for a, _, b in base) and all(end <= a or b <= start for a, _, b in more):
            more.append((start, kind, end))

    for span in _accounts(text):
        add(*span, around=True)
    for kind, pattern, word in _WITH_WORD:
        for m in pattern.finditer(text):
            if score(text, m.start(), word) >= LEAST:
                add(m.start(), kind, m.end(), around=False)
    for span in _keys(text):
        add(*span, around=True)
    return sorted(base), sorted(more)


def _scan(part: pa.RecordBatch) -> list[tuple[list[Span], list[Span]]]:
    """Spans of each text; texts without a digit or @ have none and are not searched."""
    column = part.column("text")
    texts = Texts(column)
    signs = np.flatnonzero((texts.data == ord("@")) | ((texts.data >= ord("0")) & (texts.data <= ord("9"))))
    some = np.diff(np.searchsorted(signs, texts.bounds)) > 0
    return [find_spans(column[i].as_py()) if some[i] else ([], []) for i in range(len(texts))]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: spans of each base kind counted and digested, and all spans listed.

    Positions count characters, ends are exclusive. Null texts are empty.
    """
    def digest(part: pa.RecordBatch) -> list[pa.Array]:
        found = _scan(part)
        counts = [pa.array([sum(k == kind for _, k, _ in base) for base, _ in found], pa.int64()) for kind in range(BASE_KINDS)]
        return [*counts, pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string()),
                pa.array([_listed(sorted(base + more)) for base, more in found], pa.string())]

    added = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_texts(documents.select("doc_id", "text"), "text", added, digest)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by the name of its kind; overlapping spans become one."""
    parts, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``, and ``n_chars``, if there is one, adjusted.

    Null texts stay null; texts without personal data, very long ones and repeated rows
    are kept as they are, and no rows give no rows.
    """
    changed = free_name(documents, "changed")

    def masked(part: pa.RecordBatch) -> list[pa.Array]:
        column = part.column("text")
        found = _scan(part)
        texts = [mask(column[i].as_py(), base + more) if base or more else column[i].as_py() for i, (base, more) in enumerate(found)]
        return [pa.array(texts, pa.string()), pa.array([bool(base or more) for base, more in found])]

    rows = map_texts(documents, "text", f"text string, {changed} boolean", masked)
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col(changed), length).otherwise(F.col("n_chars")))
    return rows.select(*[F.col(f"`{name}`") for name in documents.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every text of the documents table."""
    return personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
