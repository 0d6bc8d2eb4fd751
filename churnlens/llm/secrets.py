"""Secrets in whole texts: fixed patterns, and literals bound to sensitive names.

Three patterns find what looks like a secret by itself: an assignment to a name
such as ``password``, an access key id, and a long run of hexadecimal digits.
Beyond them, source and configuration lines are lexed into names, literals and
assignments.  Literals are followed through named constants and concatenation,
and each literal is scored by the name it ends up in and by how random it looks:
``DEFAULT = "x9Kd0qLm2"`` is a secret once ``db_credential = DEFAULT`` follows.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.texts import documents, map_texts

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8

#: Kinds of spans, in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "named")

#: How sensitive a word of a name makes the name.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 1.0, "credentials": 1.0,
    "apikey": 1.0, "token": 0.9, "bearer": 0.9, "auth": 0.7, "signing": 0.7, "encryption": 0.7, "private": 0.6, "key": 0.6, "pass": 0.6,
}
#: A literal counts as secret from this product of its name's and its own score on.
THRESHOLD = 0.5

#: A type with parameters or alternatives, such as ``Optional[str]`` or ``string | null``, from its colon to the sign of assignment.
TYPED = r""":\x20*(?=[\w.]+\x20*[\[|])[\w.]+(?:\[(?:[^\[\]\n=]|\[[^\[\]\n=]*\])*\])*(?:\x20*\|\x20*[\w.]+(?:\[[^\[\]\n=]*\])*)*\x20*=(?![=~>])"""
#: Types that are never the name of a constant.
TYPES = frozenset(("str", "string", "String", "bytes", "any", "Any", "object", "Text"))

LEXEME = re.compile(
    r"""(?P<string>"(?:[^"\\\n]++|\\.)*+"|'(?:[^'\\\n]++|\\.)*+')"""
    r"""|(?P<open>"[^"\\\n]*+\\.(?:[^"\\\n]++|\\.)*+|'[^'\\\n]*+\\.(?:[^'\\\n]++|\\.)*+)"""  # a string with escapes that its line doesn't close
    r"""|(?P<assign>:=|=>|""" + TYPED + r"""|:(?!//)|(?<![=!<>])=(?![=~]))|(?P<plus>\+)|(?P<end>[;,\n(){}\[\]])"""
    r"""|(?P<name>[A-Za-z_][\w.-]*)|(?P<bare>[^\s"'=:;,(){}\[\]+]+)|(?P<other>\S)"""
)
SIGN = re.compile(r"[:=]")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Words in values that only stand for a secret, and how many characters at the edge of a part can hold one of them.
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|environ|getenv")
EDGE = 10
#: Characters of a joined value from which on its counts are scaled down.
MOST_COUNTED = 1e6


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    value: int
    """Where the secret itself starts: after the name of an assignment."""


class Literal:
    """A literal in the text, or two joined by ``+``: it refers to its parts, so joining costs the same however long they are."""

    __slots__ = ("counts", "end", "head", "left", "listed", "marked", "right", "start", "tail")

    def __init__(self, start: int, end: int, left: Literal | None = None, right: Literal | None = None):
        self.start, self.end, self.left, self.right = start, end, left, right
        self.counts: np.ndarray | None = None
        self.listed = False

    def measure(self, text: str) -> None:
        """Count the characters of the whole value by their low seven bits, and look for words that mark placeholders."""
        waiting = [self]
        while waiting:
            one = waiting[-1]
            if one.counts is None and one.left is None:
                content = text[one.start : one.end]
                codes = np.frombuffer(content.encode("utf-32-le", "surrogatepass"), np.uint32)
                one.counts = np.bincount(codes & 127, minlength=128).astype(np.float32)
                one.head, one.tail, one.marked = content[:EDGE], content[-EDGE:], bool(PLACEHOLDER.search(content))
            elif one.counts is None:
                left, right = one.left, one.right
                if left.counts is None or right.counts is None:
                    waiting += [left, right]
                    continue
                one.counts = left.counts + right.counts
                if one.counts.sum() > MOST_COUNTED:
                    one.counts = one.counts / 1024  # constants that are doubled again and again
                one.head = left.head if len(left.head) == EDGE else (left.head + right.head)[:EDGE]
                one.tail = right.tail if len(right.tail) == EDGE else (left.tail + right.tail)[-EDGE:]
                one.marked = left.marked or right.marked or bool(PLACEHOLDER.search(left.tail + right.head))
            waiting.pop()

    def spans(self) -> Iterator[tuple[int, int]]:
        """Where its parts stand, each part of a text only once."""
        waiting = [self]
        while waiting:
            one = waiting.pop()
            if one.listed:
                continue
            one.listed = True
            if one.left is None:
                yield one.start, one.end
            else:
                waiting += [one.right, one.left]


def name_score(name: str) -> float:
    return max([SENSITIVE.get(part.lower(), 0.0) for part in NAME_PART.findall(name)], default=0.0)


def literal_score(literal: Literal, text: str) -> float:
    """0 for short, spaced or placeholder values, near 1 for long random ones."""
    literal.measure(text)
    counts, size = literal.counts, float(literal.counts.sum())
    if size < MIN_ASSIGNED or counts[ord(" ")] or literal.marked or literal.head[0] in "$<%{":
        return 0.0
    if size in (counts[ord("x")] + counts[ord("X")], counts[ord("*")]):
        return 0.0
    shares = counts[counts > 0] / size
    entropy = -float((shares * np.log2(shares)).sum())
    digits, letters = counts[48:58].sum(), counts[65:91].sum() + counts[97:123].sum()
    mixed = bool(digits) + bool(letters) + (digits + letters + counts[ord("_")] < size)
    return min(1.0, entropy / 3) * (1.0 if mixed > 1 else 0.5)


def bound_literals(text: str) -> list[tuple[str, Literal]]:
    """Every (name, literal) pair that assignments in ``text`` make, constants and ``+`` followed."""
    constants: dict[str, Literal] = {}
    found: list[tuple[str, Literal]] = []
    before: str | None = None  # the last name or string: an assignment sign may follow it
    targets: list[str] = []
    value: Literal | None = None
    alone: str | None = None  # the value as written, if it is a single operand
    joined = True  # whether the next operand belongs to the value
    key = False  # whether ``before`` is a string right after a bracket

    def close() -> None:
        nonlocal targets, value
        if value is not None:
            constants.update((target, value) for target in targets if target not in TYPES)
            found.extend((target, value) for target in targets)
        targets, value = [], None

    start = 0
    while (sign := SIGN.search(text, start)) is not None:
        begin, end = text.rfind("\n", 0, sign.start()) + 1, text.find("\n", sign.start())
        end = len(text) if end < 0 else end
        for m in LEXEME.finditer(text, max(begin, start), end):
            kind, lexeme = m.lastgroup, m[0]
            if kind == "assign":
                chained = bool(before) and value is not None and alone == before
                if chained:
                    value = None  # a = b = "..." or a: b = "...": b is a target or a type, not a value
                if not (chained and lexeme == "="):
                    close()
                targets, joined = [*targets, before] if before is not None else [], True
            elif kind == "plus":
                joined = True
            elif kind in ("string", "name", "bare"):
                inner = (m.start() + 1, m.end() - 1) if kind == "string" else (m.start(), m.end())
                content = text[inner[0] : inner[1]]
                before, key = content, kind == "string" and text[m.start() - 1 : m.start()] == "["
                if targets and joined:
                    operand = constants.get(content) if kind == "name" else None
                    operand = operand or Literal(*inner)
                    alone = content if value is None else None
                    value = operand if value is None else Literal(0, 0, value, operand)
                    joined = False
                elif targets:
                    close()
            else:
                close()
                if not (lexeme == "]" and key):  # settings["name"] = "...": the key is the target
                    before = None
                key = False
        close()
        before = None
        start = end + 1
    return found


def find_secrets(text: str) -> list[Span]:
    """All spans of secrets in ``text``, by start and kind; offsets count code points, ends are exclusive."""
    spans = {
        Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED
    }
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        spans |= {Span(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(text)}
    starts = sorted(s.start for s in spans)
    ends = list(accumulate([s.end for s in sorted(spans)], max))
    for name, literal in bound_literals(text):
        sensitive = name_score(name)
        if sensitive >= THRESHOLD and sensitive * literal_score(literal, text) >= THRESHOLD:
            for start, end in literal.spans():
                at = bisect_right(starts, start)
                if start < end and not (at and ends[at - 1] >= end):  # not inside what a pattern found
                    spans.add(Span(start, 3, end, start))
    return sorted(spans)


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with each secret replaced by ``mark``; names that secrets are assigned to stay."""
    kept, at = [], 0
    for value, end in sorted((s.value, s.end) for s in spans):
        if value >= at:
            kept += [text[at:value], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def listed(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans])


def scan_texts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, counts for each pattern, ``base_spans``, ``spans`` and the ``redacted`` text of every row.

    Spans read ``kind:start:end``.  A null or empty text has no spans and an
    empty redacted text.  Repeated rows give repeated results; other columns are
    ignored.
    """

    def compute(texts: list[str]) -> list[list]:
        found = [find_secrets(text) for text in texts]
        counts = [[sum(s.kind == kind for s in spans) for spans in found] for kind in range(3)]
        base = [listed([s for s in spans if s.kind < 3]) for spans in found]
        return [*counts, base, [listed(s) for s in found], [redact(t, s) if s else t for t, s in zip(texts, found, strict=True)]]

    return map_texts(docs, compute, "n_assign long, n_access long, n_hex long, base_spans string, spans string, redacted string", keep)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts, a digest of the pattern spans, and all spans."""
    found = scan_texts(documents(spark, sf_dir))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
