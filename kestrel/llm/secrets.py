"""Secrets in texts: well-known forms by pattern, and others by what they are assigned to.

Assignments of source code and configuration files are read into pairs of a
name and a literal. Names that stand for other names pass their literal on, so
that ``a = "..."`` is found when ``db_password = a`` follows. A type between a
name and its value (``pwd: str = "..."``) is passed over.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

COLUMN = "secrets"
KINDS = ("assign", "access", "hex", "literal")
FORMS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               re.ASCII | re.IGNORECASE, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", re.ASCII, 0, 18),
    "hex": (r"[0-9a-f]{16,}", re.ASCII, 0, 16),
}
#: A text without any of these has no match of the first form.
ASSIGNED = ("passw", "secret", "token", "api")
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
             "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "key": 0.6, "auth": 0.6, "private": 0.5, "pass": 0.8}
ASSIGNMENT = r"""(?x) (?<![\w.$-]) ["']? (?P<name> [A-Za-z_$][\w.$-]* ) ["']? \s*
    (?: : \s* [A-Za-z_][\w.]* (?: \[[^]=]*]+ | <[^>=]*>+ )? (?: \s*\|\s*[A-Za-z_][\w.]* )* \s* =(?![=>]) | :=|=>|=|: ) \s*
    (?: (?P<quote> ["'`] ) (?P<literal> (?: \\. | (?!(?P=quote)) [^\\] )+ ) (?P=quote)
      | (?P<other> [A-Za-z_$][\w.$]* ) (?= \s* (?: [;,\#}] | $ ) ) | (?P<bare> [^\s"'`;,]+ ) )"""


def find_secrets(docs: DataFrame, least: float = 1.0, mask: str | None = None) -> DataFrame:
    """``docs`` with an array column ``secrets`` of ``kind, start, end`` in code points, which replaces one of that
    name.

    ``assign``, ``access`` and ``hex`` are fixed forms; ``literal`` adds literals outside them that score
    ``least`` or more. With ``mask`` the secret values in ``text`` are replaced by it. Null and empty texts have
    none and stay as they are.
    """
    docs = docs.drop(COLUMN)
    spans = T.StructType.fromDDL(f"{COLUMN} array<struct<kind: string, start: int, end: int>>")
    schema = T.StructType([*docs.schema.fields, *spans.fields])
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = {k: (re.compile(x[0], x[1]), *x[2:]) for k, x in FORMS.items()}
        assignment = re.compile(ASSIGNMENT)
        for batch in batches:
            spans, texts = [], []
            column = batch.column("text")
            for text in (x for i in range(0, len(column), 256) for x in column[i:i + 256].to_pylist()):
                found = secret_spans(text or "", forms, assignment, least)
                spans.append([dict(kind=k, start=a, end=b) for a, b, k, *_ in found])
                if mask is not None:
                    texts.append(_masked(text, [x[3:] for x in found], mask) if found else text)
            columns = batch.columns
            if mask is not None:
                at = batch.schema.get_field_index("text")
                columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kinds)], [*batch.schema.names, COLUMN])

    return docs.mapInArrow(scan, schema)


def secret_spans(text: str, forms: dict, assignment: re.Pattern, least: float) -> list[tuple]:
    """``(start, end, kind, start of value, end of value)``, by start and then in the order of the kinds."""
    found = []
    for kind, (pattern, group, length) in forms.items():
        if kind == "access" and "AKIA" not in text:
            continue
        if kind == "assign":
            lower = text.lower()
            if not any(word in lower for word in ASSIGNED):
                continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= length:
                found.append((m.start(), m.end(), kind, *m.span(group)))
    literals = sensitive_literals(text, assignment, least)
    if literals:
        starts = sorted(x for x, *_ in found)
        reach = [*accumulate((y for _, y in sorted(x[:2] for x in found)), max)]
        for a, b in literals:
            before = bisect_left(starts, b)  # the spans that start before the literal's end
            if not before or reach[before - 1] <= a:
                found.append((a, b, "literal", a, b))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def sensitive_literals(text: str, assignment: re.Pattern, least: float) -> list[tuple[int, int]]:
    """Spans of the literals whose name, or a name that takes its value from theirs, tells of a secret."""
    lower = text.lower()
    if ("=" not in text and ":" not in text) or not any(word in lower for word in SENSITIVE):
        return []
    value: dict[str, tuple[int, int]] = {}
    out, at = set(), 0
    words: list[tuple[str, str, tuple[int, int]]] = []
    for line in text.split("\n"):
        if "=" in line or ":" in line:
            for m in assignment.finditer(line):
                group = "literal" if m["literal"] else "bare" if m["bare"] else "other"
                span = value.get(m["other"]) if group == "other" else None
                if span is None:
                    span = at + m.start(group), at + m.end(group)
                    if group == "other" and not any(c.isdigit() for c in m["other"]):
                        words.append((m["name"], m["other"], span))
                        continue
                value[m["name"]] = span
                if name_score(m["name"]) + literal_score(text[slice(*span)]) >= least:
                    out.add(span)
        at += len(line) + 1
    # Unquoted letters are a value if they stand nowhere but behind such signs; else they name something.
    values = Counter(word.rstrip(".") for _, word, _ in words)
    meant = [(word.rstrip("."), span) for name, word, span in words if name_score(name) + literal_score(word) >= least]
    uses = name_uses(text, {word.count(".") + 1 for word, _ in meant})
    out.update(span for word, span in meant if uses[word] == values[word])
    return sorted(out)


def name_uses(text: str, parts: set[int]) -> Counter:
    """How often each name of so many dotted ``parts`` (1 for ``a``, 2 for ``a.b``) stands in a text."""
    uses = Counter()
    for name in re.findall(r"[\w$]+(?:\.[\w$]+)*", text) if parts else ():
        names = name.split(".")
        for n in parts:
            uses.update(".".join(names[i:i + n]) for i in range(len(names) - n + 1))
    return uses


def name_score(name: str) -> float:
    """How surely a name is one of a secret, by its words (``dbPassword``, ``db_password``, ``DB.PASSWORD``)."""
    words = re.sub(r"([a-z0-9])([A-Z])", r"\1 \2", name).lower()
    return max((SENSITIVE.get(w, 0.0) for w in re.split(r"[^a-z0-9]+", words)), default=0.0)


def literal_score(literal: str) -> float:
    """Up to 0.5 for long, random-looking values; -1 for what can't be a secret: short, spaced or a reference."""
    if len(literal) < 8 or any(c.isspace() for c in literal) or re.match(r"[$%<{]|https?://", literal):
        return -1.0
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    mixed = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
    return min(0.3, bits / 12) + 0.2 * mixed


def _masked(text: str, values: list[tuple[int, int]], mask: str) -> str:
    out, at = [], 0
    for a, b in sorted(values):
        if a >= at:
            out += [text[at:a], mask]
        at = max(at, b)
    return "".join([*out, text[at:]])
