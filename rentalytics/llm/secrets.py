"""Finding secrets in source code, configuration and prose.

Three plain patterns find assignments to secret-sounding names, cloud access keys
and long hexadecimal strings. Beside them, assignments are read the way a
language would read them: a name, an operator and a value made of quoted
literals, bare words, earlier constants and ``+`` between them. A literal counts
as a secret if the name it ends up in sounds secret and it looks random enough,
even where it reaches that name through a constant with a harmless name.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts of names that hold secrets, with how sure each is.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "api_key": 1.0, "access_key": 1.0, "private_key": 1.0, "signing_key": 1.0, "encryption_key": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.7, "bearer": 0.9, "cookie": 0.6, "dsn": 0.6,
}
PLACEHOLDER = re.compile(r"(?i)^(?:change[_ -]?me|example|none|null|true|false|todo|your[ _-].*|x+|\*+)$")
#: Parts of a literal that something else fills in; what stands around them still counts.
TEMPLATE = re.compile(r"\$\{[^{}]*\}|\{\{.*?\}\}|\$\([^()]*\)|%\(\w+\)s|^(?:\{[\w.]*\}|<[^<>]*>|\[[A-Za-z_ -]*\])$")
CALL = re.compile(r"[A-Za-z_][\w.]*+\(", re.A)
#: A type between a name and its value: ``: str``, ``?: string | null``, ``: &'static str``, ``[]``, ``As String`` or Go's ``string``.
TYPE = r"""(?:[?!]?[ \t]*+:[ \t]*+(?:&(?:'\w++[ \t]++)?)?(?P<type>[A-Za-z_][\w.]*+)(?:\[[^\]\n=]*+\]++|<[^>\n=]*+>++)*+\??
    (?:[ \t]*+\|[ \t]*+[\w.]++(?:\[\])*+)*+
    |\[\w*+\]|[ \t]++(?:As[ \t]++\w++|\*?string|\[\]byte|n?varchar\(\w++\)|(?(var)[\w.*]++|(?!))))(?=[ \t]++=[ \t]|[ \t]*+=["'])"""
TARGET = re.compile(r"""(?<![\w$.-])(?P<var>var[ \t]++)?["']?(?P<name>[A-Za-z_$][\w$.-]*+)["']?\]?(?:""" + re.sub(r"\n +", "", TYPE)
                    + r""")?[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+""", re.A)
TERM = re.compile(r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"'`,;+(){}\[\]<>]++))(?:[ \t]*+(\+)[ \t]*+)?""")
CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
THRESHOLD = 0.5
LARGE = 1_000_000  # characters beyond which only their proportions are kept

Span = tuple[int, int]


def name_score(name: str) -> float:
    """How surely a variable, key or field of this name holds a secret."""
    plain = "_" + re.sub(r"[^a-z0-9]+", "_", CAMEL.sub("_", name).lower()) + "_"
    return max((s for part, s in SENSITIVE.items() if f"_{part}_" in plain), default=0.0)


class Value:
    """What is assigned: a literal, or several joined by ``+``, described by its characters instead of its text.

    A program can double a text with every line, so texts are never put together.
    """

    __slots__ = ("chars", "size", "plain", "parts")

    def __init__(self, chars: dict[str, float], plain: bool, parts: tuple[Value | Span, ...]) -> None:
        self.size = sum(chars.values())
        self.chars = {c: n * LARGE / self.size for c, n in chars.items()} if self.size > LARGE else chars
        self.plain, self.parts = plain, parts

    @classmethod
    def literal(cls, text: str, span: Span) -> Value:
        text = TEMPLATE.sub("", text).strip()
        return cls({} if PLACEHOLDER.match(text) else Counter(text), text.isalpha() and (text.islower() or text.istitle()), (span,))

    def __add__(self, other: Value) -> Value:
        if not self.size or not other.size:
            return Value(self.chars or other.chars, self.plain or other.plain, (self, other))
        return Value({c: self.chars.get(c, 0) + other.chars.get(c, 0) for c in self.chars.keys() | other.chars.keys()},
                     self.plain and other.plain, (self, other))

    def score(self) -> float:
        """How much it looks like a secret: its bits of character entropy, full from 20 on; 0 for placeholders."""
        if self.size < 6:
            return 0.0
        size = sum(self.chars.values())
        spread = -sum(n / size * math.log2(n / size) for n in self.chars.values())
        return min(1.0, spread * size / 20) * (0.4 if self.plain else 1.0)


def literal_score(text: str) -> float:
    return Value.literal(text, (0, 0)).score()


def _value_at(text: str, at: int, constants: dict[str, Value], read: dict[int, tuple[Value | None, int]]) -> tuple[Value | None, int]:
    """The value that starts at a place and where it ends. ``read`` keeps those known, so no chain is read twice."""
    chain = []
    while at not in read:
        if CALL.match(text, at) or not (term := TERM.match(text, at)):
            read[at] = None, at
            break
        kind = next(k for k in (1, 2, 3) if term[k] is not None)
        known = constants.get(term[kind]) if kind == 3 else None
        chain.append((at, known or Value.literal(term[kind], term.span(kind))))
        at = term.end()
        if not term[4]:
            read[at] = None, at
            break
    value, end = read[at]
    for start, part in reversed(chain):
        value = part + value if value else part
        read[start] = value, end
    return value, end


def named_literals(text: str) -> Iterator[tuple[str, Value]]:
    """Each assignment's name and value, constants followed."""
    constants: dict[str, Value] = {}
    read: dict[int, tuple[Value | None, int]] = {}
    end = 0
    for target in TARGET.finditer(text):
        if target.start() < end:
            continue
        value, stop = _value_at(text, target.end(), constants, read)
        if value:
            end = stop if text[target.end():target.end() + 1] in "\"'" else end
            for name in filter(None, (target["name"], target["type"])):  # in ``if ready: token = "..."`` the name comes last
                constants[name] = value
                yield name, value


def _secret_places(text: str) -> set[Span]:
    """Places of all literals that end up in a name that sounds secret."""
    places: set[Span] = set()
    seen: set[int] = set()
    kept = []  # keeps values alive, so that no two share an identity
    for name, value in named_literals(text):
        if name_score(name) * value.score() >= THRESHOLD:
            kept.append(value)
            waiting = [value]
            while waiting:
                part = waiting.pop()
                if isinstance(part, tuple):
                    places.add(part)
                elif id(part) not in seen:
                    seen.add(id(part))
                    waiting += part.parts
    return {p for p in places if p[1] > p[0]}


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, sorted; ``kind`` is a place in ``KINDS``, positions are code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    covered, reach = [], 0  # base finds in order, each with how far those up to it reach
    for a, _, b in sorted(found):
        reach = max(reach, b)
        covered.append((a, reach))
    for a, b in _secret_places(text):
        k = bisect_right(covered, (a, len(text) + 1))
        if not k or covered[k - 1][1] < b:
            found.append((a, 3, b))
    return sorted(found)


def scan_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    ``spans`` lists ``kind:start:end`` of every secret, by start and then kind;
    ``base_sha256`` is the digest of the same list without kind ``literal``. A
    null text counts as empty, and repeated rows each get a row.
    """
    def run(batches):
        for b in batches:
            rows = []
            for t in b.column(1).to_pylist():
                found = find_secrets(t or "")
                listed = [f"{KINDS[k]}:{a}:{e}" for a, k, e in found]
                base = ",".join(s for s, f in zip(listed, found) if f[1] < 3)
                count = Counter(f[1] for f in found)
                rows.append((count[0], count[1], count[2], hashlib.sha256(base.encode()).hexdigest(), ",".join(listed)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, columns, kinds)],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
             "base_sha256 string, spans string")
