"""Secrets in texts: known forms, and literals assigned to sensitive names.

Known forms are three patterns: a secret's keyword with a value, cloud access
keys, and long runs of hexadecimal digits. They find no secret whose name or
form is unusual, so texts are also read as source code or configuration:

1. Assignments are lexed into (target name, value) pairs: `name = "..."`, with
   or without a type, `"name": "..."`, `name: ...`, `section.name=...`,
   `table["name"] = ...`, `--name=...`, `<name>...</name>`. A value is a chain
   of literals and names, joined by `+` or side by side.
2. A name used as a value stands for what was assigned to it anywhere in the
   text, so `K = "..."; password = K` makes the literal a password.
3. A literal's score is that of the most sensitive name it reaches, times how
   far it looks like a chosen or random string instead of a word or a blank.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices

ASSIGN, ACCESS, HEX, NAMED = KINDS = ("assign", "access", "hex", "named")
KEYWORD_VALUE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
LEAST_VALUE = 12
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile("[0-9a-f]{16,}")

# How far a word in a name marks its value as secret, or as something about a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passwort": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.7, "secret": 1.0,
    "credential": 1.0, "credentials": 1.0, "token": 0.9, "apikey": 1.0, "key": 0.4, "api": 0.4, "access": 0.3,
    "private": 0.5, "auth": 0.6, "bearer": 0.8, "signing": 0.5, "encryption": 0.5, "salt": 0.6, "pin": 0.5}
HARMLESS = {
    "public", "id", "name", "url", "uri", "path", "file", "dir", "count", "length", "size", "min", "max", "type",
    "field", "label", "hint", "policy", "expiry", "expires", "ttl", "limit", "prompt", "reset", "endpoint"}
ROOTS = tuple(w.encode() for w in SENSITIVE)
BLANK = re.compile(
    r"change.?me|example|placeholder|dummy|redacted|your[-_ ]|insert[-_ ]|x{4}|\*{3}|\.{3}|^[<$%{].*[>})%]$|\$\{|\{\{", re.I)
LEAST_SCORE = 0.5
LEAST_LETTERS = 8
# Bits of a string (its length times the entropy of its letters) that make it certain.
SURE_BITS = 32

TARGET = re.compile(
    r"""(?<![\w$.-])([\w$.-]++)["'`\]]{0,3}\x20*+"""
    r"""(:=|=>|(?::\x20*+[A-Za-z][\w.]*+(?:\[[\w., ]*+\])?+\x20*+)?=(?![=~])|:(?![:/])|>)\s{0,2}""", re.ASCII)
VALUE = re.compile(
    r"""[bfruBFRU]{0,2}("{3}|'{3}|["'`])((?:\\.|(?!\1)[^\\\n])*+)\1|([^\s"'`,;(){}\[\]<>+]++)(?!\()""")
JOIN = re.compile(r"\x20*+(?:\+\s*+|(?=[\"']))")
WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


def known_forms(text: str) -> list[Span]:
    """Spans of the three patterns, each kind's leftmost without overlaps."""
    found = []
    lower = text.encode().lower()
    if any(word in lower for word in KEYWORDS):
        found += [Span(ASSIGN, *m.span()) for m in KEYWORD_VALUE.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [Span(ACCESS, *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [Span(HEX, *m.span()) for m in HEX_RUN.finditer(text)]


def name_score(name: str) -> float:
    """How sensitive a target is, from the words of its name: 0 to 1."""
    words = [w.lower() for w in WORD.findall(name)]
    if HARMLESS.intersection(words):
        return 0.0
    return min(1.0, sum(SENSITIVE.get(w, 0.0) for w in set(words)))


def literal_score(value: str, quoted: bool) -> float:
    """How far a string looks chosen or random: 0 to 1. Blanks to be filled in
    score 0, and so do plain words without quotes, which may be prose."""
    if len(value) < LEAST_LETTERS or any(map(str.isspace, value)) or BLANK.search(value):
        return 0.0
    if not quoted and (value.isalpha() or value.replace(".", "").isdigit() or "://" in value):
        return 0.0
    shares = [n / len(value) for n in Counter(value).values()]
    return min(1.0, -sum(p * math.log2(p) for p in shares) * len(value) / SURE_BITS)


def _short(name: str) -> str:
    return name.strip("-.").rpartition(".")[2]


def _pairs(text: str) -> Iterator[tuple[str, list[tuple[int, int, bool]]]]:
    """(target name, parts of its value); a part is (start, end, quoted)."""
    for target in TARGET.finditer(text):
        if target[2] == ">" and not text.endswith("<", 0, target.start()):
            continue  # a comparison, not an element
        parts, at = [], target.end()
        while part := VALUE.match(text, at):
            parts.append((*part.span(2), True) if part[1] else (*part.span(3), False))
            if not (join := JOIN.match(text, part.end())):
                break
            at = join.end()
        if parts:
            yield target[1], parts


def named_literals(text: str) -> list[Span]:
    """Literals that a sensitive name holds, directly or through other names."""
    lower = text.encode().lower()
    if not any(root in lower for root in ROOTS) or not any(c in text for c in "=:>"):
        return []
    pairs = list(_pairs(text))
    assigned = defaultdict(list)
    for i, (name, _) in enumerate(pairs):
        assigned[_short(name)].append(i)
    scores = [name_score(name) for name, _ in pairs]
    found, seen, opened = [], set(), set()
    # The most sensitive names first: what they reach needs no second look.
    for first in sorted((i for i, s in enumerate(scores) if s > 0), key=lambda i: -scores[i]):
        todo = [first]
        while todo:
            i = todo.pop()
            if i in seen:
                continue
            seen.add(i)
            literals = []
            for start, end, quoted in pairs[i][1]:
                name = "" if quoted else _short(text[start:end])
                if name in assigned:
                    todo += assigned[name] if name not in opened else ()
                    opened.add(name)
                else:
                    end -= 0 if quoted else len(text[start:end]) - len(text[start:end].rstrip(".:!?"))
                    literals.append((start, end, quoted))
            value = "".join(text[start:end] for start, end, _ in literals)
            score = scores[first] * literal_score(value, any(q for _, _, q in literals))
            if score >= LEAST_SCORE:
                found += [Span(NAMED, start, end, pairs[first][0], score) for start, end, _ in literals if end > start]
    return found


def find_spans(text: str | None) -> list[Span]:
    """All secrets of a text by start, then kind. A named literal that a known
    form covers already is left out."""
    if not text:
        return []
    found, reach = [], 0
    for span in sorted(known_forms(text) + named_literals(text), key=lambda s: (s.start, KINDS.index(s.kind), s.end)):
        if span.kind != NAMED or span.end > reach:
            found.append(span)
        reach = max(reach, span.end)
    return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, spans: where every whole text holds secrets.

    A span has `kind`, `start` and `end` (characters, end exclusive), the
    sensitive `name` it belongs to if the text says so, and a `score` from
    `LEAST_SCORE` to 1. Null and empty texts have no spans, rows that repeat an
    id each give a row, and an empty table gives no rows. A text is read whole
    by one task, in time and memory proportional to its length.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                      ("name", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [[s._asdict() for s in find_spans(text)] for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, type=pa.list_(span))],
                                             names=["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long, name: string, score: double>>")
