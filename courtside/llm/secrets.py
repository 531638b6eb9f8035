"""Finding secrets in texts that hold source code and configuration.

Three patterns find well-known forms.  Beside them, assignments are read as source and
configuration files write them: a name, a sign such as ``=``, ``:``, ``:=`` or ``=>``, and
an expression of literals and other names.  A literal is a secret if what it is assigned
to is named like one, directly or over constants in between, and if it looks chosen
or generated and not like an example::

    _K = "hunter2hunter2"          # found, because of the next line
    settings = {"db": {"pwd": _K}}
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import bounded_batches

# Kind, pattern, the group that has the secret, and how many characters that needs.
PATTERNS = (
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
NAMED = "named"
KINDS = (*(kind for kind, *_ in PATTERNS), NAMED)

# How surely each word of a name tells a secret.  Two words that only tell one together are joined by a space.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "secret": 1.0, "secrets": 1.0,
    "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "api key": 0.9, "private key": 0.9, "access key": 0.9,
    "encryption key": 0.9, "signing key": 0.9, "account key": 0.9, "token": 0.8, "auth": 0.7, "bearer": 0.8, "pass": 0.8,
}
# Names that speak about a secret and don't hold it.
ABOUT = {"name", "field", "file", "path", "url", "uri", "length", "len", "size", "type", "hint", "label", "prompt", "policy", "expiry", "expires", "id", "count", "limit", "placeholder", "error", "message"}
EXAMPLE = re.compile(r"(?i)example|change_?me|placeholder|dummy|sample|redacted|your[_-]|^x+$|^\*+$|^<.*>$|^(none|null|true|false|undefined|todo|test|password|secret|token)$|(.)\2{5}")
MIN_LENGTH = 8
MIN_SCORE = 0.5

_NAME = r"[A-Za-z_$][\w$]*+(?:[.-][A-Za-z_$][\w$]*+)*+"
# A name, what closes it when it is quoted or a key in brackets, perhaps its type, and the sign.
_TARGET = re.compile(rf"""(?a)(?<![\w$.-])({_NAME})["']?\]?[\x20\t]*+(?::[\x20\t]*+[A-Za-z_][\w.]*+[\x20\t]*+(?==))?(?::=|=>|[:=](?!=))[\x20\t]*+""")
# A term of an expression: a literal, a name, or a value without quotes as configuration files have them.
_TERM = re.compile(
    rf"""(?a)(?:[rbufRBUF]{{1,2}}(?=["']))?(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|({_NAME})(?![^\s,;+)\]}}])|((?:\$\{{\w++\}}|[^\s"'`,;(){{}}\[\]<>])++))"""
)
_AND = re.compile(r"[\x20\t]*+[+.&][\x20\t]*+(?:\\?\r?\n[\x20\t]*+)?")
_REFERENCE = re.compile(r"(?a)\$?\{([A-Za-z_]\w*)\}|\$([A-Za-z_]\w*)")
_NAME_WORD = re.compile(r"(?a)[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    name: str | None


def name_weight(name: str) -> float:
    """How surely a variable, key or option of this name holds a secret, 0 to 1."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    if not words or words[-1] in ABOUT:
        return 0.0
    pairs = (" ".join(pair) for pair in zip(words, words[1:]))
    return max((NAME_WEIGHTS.get(w, 0.0) for w in (*words, *pairs)), default=0.0)


def literal_weight(literal: str) -> float:
    """How much a literal looks like a chosen or generated secret, 0 to 1; what it refers to doesn't count."""
    literal = _REFERENCE.sub("", literal)
    if len(literal) < MIN_LENGTH or not literal.isascii() or re.search(r"\s", literal) or EXAMPLE.search(literal):
        return 0.0
    counts = Counter(literal)
    entropy = -sum(n / len(literal) * log2(n / len(literal)) for n in counts.values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    # A plain word has one kind of character and about 2.5 bits for each.
    return min(1.0, 0.25 * (kinds - 1) + max(0.0, entropy - 2.0) / 3)


def _expression(text: str, at: int) -> tuple[list[tuple[int, int]], list[str]]:
    """Spans of the terms of the expression from ``at``, and the names it refers to."""
    literals, names = [], []
    while term := _TERM.match(text, at):
        double, single, name, bare = term.groups()
        if name is not None:
            names.append(name.lstrip("$"))
            literals.append(term.span(3))
        else:
            group = 1 if double is not None else 2 if single is not None else 4
            literals.append(term.span(group))
            names += [a or b for a, b in _REFERENCE.findall(term[group])]
        at = term.end()
        # Values without quotes end where they end.
        if bare is not None or not (more := _AND.match(text, at)):
            break
        at = more.end()
    return literals, names


def named_literals(text: str) -> list[Span]:
    """Literals that are assigned to names of secrets, over constants too.

    Assignments are read once in order, so that a name means its last value before; then
    weights are handed back from users to constants in one pass from the end.
    """
    targets: list[str] = []
    weights: list[float] = []
    literals: list[list[tuple[int, int]]] = []
    used: list[list[int]] = []
    defined: dict[str, int] = {}
    for found in _TARGET.finditer(text):
        spans, names = _expression(text, found.end())
        if not spans:
            continue
        used.append([defined[n] for n in names if n in defined])
        # A bare name is a constant where there is one of this name, and else a plain value.
        literals.append([s for s in spans if text[slice(*s)].lstrip("$") not in defined])
        targets.append(found[1])
        weights.append(name_weight(found[1]))
        defined[found[1]] = len(targets) - 1
    reason = list(targets)
    for user in range(len(targets) - 1, -1, -1):
        for constant in used[user]:
            if weights[user] > weights[constant]:
                weights[constant], reason[constant] = weights[user], reason[user]
    return [
        Span(start, end, NAMED, name)
        for name, weight, spans in zip(reason, weights, literals)
        if weight and weight * literal_weight("".join(text[slice(*s)] for s in spans)) >= MIN_SCORE
        for start, end in spans
        if end > start
    ]


def find_spans(text: str) -> list[Span]:
    """All secrets of a text in order; a literal that a pattern found already isn't listed again."""
    spans = [
        Span(*m.span(), kind, None)
        for kind, pattern, group, size in PATTERNS
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= size
    ]
    if "=" in text or ":" in text:
        covered = sorted((s.start, s.end) for s in spans)
        at, reach = 0, 0
        for span in sorted(set(named_literals(text))):
            while at < len(covered) and covered[at][0] <= span.start:
                reach = max(reach, covered[at][1])
                at += 1
            if reach < span.end:
                spans.append(span)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("name", pa.string())]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of each row of ``docs`` (``doc_id``, ``text``).

    ``secrets`` is an array in the order of the text: ``start`` and ``end`` (code points,
    end exclusive), ``kind`` (``assign``, ``access`` and ``hex`` for the patterns, ``named`` for
    literals found by what they are assigned to) and, for the last kind, that ``name``.  A NULL or empty text
    has none; repeated rows get a row each; an empty table gives no rows; further columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            found = [[s._asdict() for s in find_spans(t)] if t else [] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, _SPAN_TYPE)], ["doc_id", "secrets"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, secrets array<struct<start: bigint, end: bigint, kind: string, name: string>>")
