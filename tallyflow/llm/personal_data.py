"""Personal data found from anchors.

An Aho-Corasick automaton finds the few places where personal data can be:
at-signs, plus signs, digits, address schemes and words that announce an
account. From each anchor a small parser expands to the boundaries of one item
and validates it, so most of a text is passed over once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"://[^\s<>\"'`{}|\\^]*[^\s<>\"'`{}|\\^.,;:!?)\]]")
ACCOUNT = re.compile(r"(?: ?(?:no|nr|number|id)\b\.?)?[ :#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}|[0-9][0-9-]{4,18}[0-9])(?![A-Za-z0-9])")

SCHEMES = ("http", "https", "ftp", "ssh", "sftp")
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "cuenta", "compte", "customer", "passport")

SPANS = "doc_id long, spans array<struct<kind: string, start: long, end: long, value: string>>"


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign, 1))
    for scheme in SCHEMES:
        found.add_word(f"{scheme}://", ("address", len(scheme) + 3))
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, ("account", len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(double[v] for v in values[1::2])) % 10 == 0


def passes_iban(number: str) -> bool:
    plain = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind in the order of ``KINDS``, then start.

    Spans of one kind do not overlap. A match that fails validation is dropped
    and its text is not tried again for that kind.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    end = dict.fromkeys(KINDS, 0)

    def take(kind: str, match_start: int, match_end: int, valid: bool) -> None:
        end[kind] = match_end
        if valid:
            found[kind].append((match_start, match_end))

    for last, (sign, length) in anchors.iter(text):
        at = last - length + 1
        if sign == "@":
            left = at
            while left > end["email"] and LOCAL_PART.match(text, left - 1, left):
                left -= 1
            if left < at and (m := DOMAIN.match(text, at + 1)):
                take("email", left, m.end(), True)
        elif sign == "+":
            if m := PHONE.match(text, at):
                take("phone", at, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif sign == "address":
            if at >= end["address"] and (m := ADDRESS.match(text, last - 2)):
                take("address", at, m.end(), True)
        elif sign == "account":
            if at >= end["account"] and (m := ACCOUNT.match(text, last + 1)):
                take("account", m.start(1), m.end(1), m[1][0].isdigit() or passes_iban(m[1]))
        elif not (at and text[at - 1] in "0123456789"):
            # A digit that begins a run of digits.
            if at >= end["ip"] and (m := IP.match(text, at)):
                take("ip", at, m.end(), all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")))
            if at >= end["card"] and (m := CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, value) of each row of ``docs`` (``doc_id``, ``text``).

    Positions count code points, the end is exclusive. Null and empty texts
    have no spans; a null id stays null; repeated rows are each reported; other
    columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
        for batch in batches:
            spans = []
            for cell in batch.column(1):
                text = cell.as_py() or ""
                spans.append([
                    {"kind": k, "start": a, "end": b, "value": text[a:b]} for k, a, b in find_spans(text, anchors)
                ])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SPANS)
