"""Find personal data by anchors: an Aho-Corasick scan finds cues, local parsers expand and check them.

One automaton pass over a text finds at-signs, digits, web schemes and
identifier cue words. Each hit is then expanded only as far as the item it
can belong to reaches: an e-mail address around its at-sign; network
addresses, payment cards and phone numbers inside the run of digits and
separators that starts at a digit; a web address with a user part after a
scheme; an account number after its cue word. Parsers are deterministic and
check the item (number ranges, the Luhn sum, the account checksum).
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.frames import SPANS, map_batches

KINDS = ("email", "ip", "card", "phone", "url", "account")
# Cue words of personal identifiers; the identifier follows the cue.
_ACCOUNT_CUES = ("iban", "account no", "account number", "acct", "passport no", "passport number", "ssn")
_SCHEMES = ("://", "mailto:", "tel:", "sip:")

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMBER_RUN = re.compile(r"[0-9\x20().+-]*")
# Addresses start where a run of digits starts; the check keeps long runs from being tried at every digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_USER_URL = re.compile(r"://[A-Za-z0-9._%+-]+(:[^\s/@]*)?@[A-Za-z0-9.-]+")
_CONTACT = re.compile(r"[A-Za-z0-9._%+@-]*[A-Za-z0-9]")
_BEFORE_ACCOUNT = re.compile(r"""["']?(?:\x20*[:=#.]\x20*|\x20+)["']?""")
_ACCOUNT = re.compile(
    r"""([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b|[A-Za-z]{0,2}[0-9][A-Za-z0-9]*(?:[\x20-][A-Za-z0-9]*[0-9][A-Za-z0-9]*)*)"""
)

# Longer than any account number with its separators; what reaches so far is none.
_ACCOUNT_REACH = 128


@cache
def _anchors() -> ahocorasick.Automaton:
    """Cues by what expands them. Letters stand in both cases, since the scan does not fold the text."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("@", 1))
    for digit in "0123456789":
        automaton.add_word(digit, ("0", 1))
    for scheme in _SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for cue in _ACCOUNT_CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            automaton.add_word(form, ("account", len(form)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """True when the digits pass the payment-card checksum."""
    doubled = "0246813579"
    total = sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])
    return total % 10 == 0


def _valid_account(value: str) -> bool:
    """At least six digits or letters; an international account number must also pass its checksum."""
    plain = re.sub(r"[\x20-]", "", value).upper()
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", plain):
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return 6 <= len(plain) <= 34


def _numbers(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Network addresses, cards and phone numbers inside one run of digits and separators."""
    found = []
    for m in _IP.finditer(text, start, end):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text, start, end):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text, start, end):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def scan_text(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every item in ``text``, by start, then kind."""
    found: list[tuple[str, int, int]] = []
    mail_end = run_end = 0
    extra = []
    for last, (kind, length) in _anchors().iter(text):
        if kind == "0":
            if last >= run_end:
                start = last - (last > 0 and text[last - 1] == "+")
                run_end = _NUMBER_RUN.match(text, last).end()
                if run_end - start >= 7:
                    found += _numbers(text, start, run_end)
        elif kind == "@":
            start = last
            while start > mail_end and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < last and (domain := _DOMAIN.match(text, last)):
                mail_end = domain.end()
                found.append(("email", start, mail_end))
        elif kind == "scheme":
            start = last - length + 1
            if text.startswith("://", start):
                if m := _USER_URL.match(text, start):
                    while start > 0 and text[start - 1].isalpha() and text[start - 1].isascii():
                        start -= 1
                    extra.append(("url", start, m.end()))
            elif (m := _CONTACT.match(text, last + 1)) and len(m[0]) >= 5:
                extra.append(("url", start, m.end()))
        elif before := _BEFORE_ACCOUNT.match(text, last + 1):
            m = _ACCOUNT.match(text, before.end(), before.end() + _ACCOUNT_REACH)
            if m and _valid_account(m[1]):
                extra.append(("account", m.start(1), m.end(1)))
    return sorted({*found, *extra}, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _scan(ids, texts):
    return ids, [[{"kind": k, "start": s, "end": e} for k, s, e in scan_text(t or "")] for t in texts]


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``spans``: every personal item as ``(kind, start, end)`` in code points, end exclusive.

    One row comes back per input row, repeated rows included; a null or empty
    text has no spans. Spans of different kinds can overlap. Other columns are
    ignored, whatever their names.
    """
    rows = documents.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return map_batches(rows, _scan, {id_col: "bigint", "spans": SPANS})


def redact_text(text: str) -> str:
    """``text`` with every item replaced by its kind in angle brackets; overlapping items become the first one."""
    parts, at = [], 0
    for kind, start, end in scan_text(text):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with personal items in the text column replaced by their kind; null texts stay null."""
    at = documents.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = pa.array([t and redact_text(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return documents.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in documents.schema]))
