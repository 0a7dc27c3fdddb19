"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns find the well-formed ones. A linear-chain conditional random
field over word shapes adds those that a pattern misses because they are
written differently, such as a phone number without its country code. It is
trained from a small labelled table of made-up lines.

A line is one sequence of the field. Every kind of finding holds a digit or an
``@``, so a line with neither has no finding and is not decoded.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salescope.llm import crf, tables, textarrays
from salescope.llm.spans import SPANS, Span, added, report

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Each run of digits is tried once, from its first digit, so a long run costs no more than its length.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(Span("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in text.split("."))
    digits = _digits(text)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Well-formed findings, leftmost and non-overlapping within each kind."""
    found = _emails(text)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


# ---- word shapes -----------------------------------------------------------

#: Classes of characters in a word's shape.
_CLASSES = {"digit": "0123456789", "at": "@", "dot": ".", "dash": "-", "plus": "+", "bracket": "()", "colon": ":/"}
_CLASS = np.full(256, 9, dtype=np.int64)
_CLASS[128:] = _CLASS[97:123] = 0
_CLASS[65:91] = 1
for _i, _chars in enumerate(_CLASSES.values(), 2):
    _CLASS[[ord(c) for c in _chars]] = _i
_SHAPES, _SIZES = 1 << 12, 32
_CODES = textarrays.mix(np.arange(1, 11, dtype=np.uint64))
#: Feature ids of a word: its shape, its digit count, and the shapes of its neighbours.
N_FEATURES = 3 * (_SHAPES + 1) + _SIZES


def shape_features(chunk: textarrays.Chunk, found: textarrays.Words) -> np.ndarray:
    """Feature ids of every word. A shape names the classes of a word's characters, runs written once."""
    classes = _CLASS[chunk.data]
    new = np.ones(len(classes), dtype=bool)
    new[1:] = classes[1:] != classes[:-1]
    new[found.starts] = True
    runs = np.flatnonzero(new)
    shape = textarrays.span_hashes(
        _CODES[classes[runs]], np.searchsorted(runs, found.starts), np.searchsorted(runs, found.ends)
    )
    shape = (shape % np.uint64(_SHAPES)).astype(np.int64)
    count = np.concatenate([[0], np.cumsum(classes == 2)])
    digits = np.minimum(count[found.ends] - count[found.starts], _SIZES - 1)
    before, after = np.full(len(shape), _SHAPES), np.full(len(shape), _SHAPES)
    before[1:], after[:-1] = shape[:-1], shape[1:]
    filled = found.first[:-1][np.diff(found.first) > 0]
    before[filled] = _SHAPES
    after[np.append(filled[1:], len(shape))[: len(filled)] - 1] = _SHAPES
    side = _SHAPES + 1
    return np.stack([shape, side + before, 2 * side + after, 3 * side + digits], axis=1)


def _sequences(lines: list[str]) -> tuple[textarrays.Words, np.ndarray, np.ndarray]:
    """Words of the lines, their features, and the code point at which each byte stands in its line."""
    [chunk] = textarrays.chunks(pa.array(lines, pa.large_string()), limit=1 << 62)
    found = textarrays.words(chunk)
    points = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    base = np.repeat(points[chunk.bounds[:-1]], np.diff(found.first))
    spans = np.stack([points[found.starts] - base, points[found.ends] - base], axis=1)
    return found, shape_features(chunk, found), spans


# ---- training --------------------------------------------------------------

#: Made-up lines to learn from: ``{kind:form}`` is a finding, ``{form}`` is none; # is a digit, ? a letter.
EXAMPLES = (
    "call {phone:(###) ###-####} today", "phone {phone:###-###-####} or write", "tel. {phone:### ### ####} and ask",
    "reach us at {phone:+# (###) ###-####} now", "fax {phone:+## ### #######}, office", "dial {phone:### ### ## ##}.",
    "{phone:(###) ###-####}", "mail {email:?????@?????.??} soon", "write to {email:????.????@????.???}, please",
    "user {email:????##@?????} logged in", "send it to {email:?????@????.????.???}.", "{email:##@????#.???????.???}",
    "host {ip:###.##.#.##} is down", "from {ip:##.###.##.###}, port 80", "ping {ip:10.#.#.#}", "{ip:###.###.##.#}",
    "card {card:#### #### #### ####} expired", "paid with {card:################} online", "{card:####-####-####-####}",
    "card {card:####.####.####.####} was used", "on {####-##-##} we met", "at {##:##:##} it ended", "{####-##-##T##:##:##}",
    "costs {##.##} or {#,###.##} each", "version {#.##.#} and {#.#}", "order {########} shipped", "order {##########} left",
    "isbn {###-#-##-######-#} in print", "pages {###-###} and {##}", "in {####} there were {###}", "id {??-######} kept",
    "sum {#######} of {####} {###} {##}", "ratio {#:#} and {##/##}", "score {##-##} at home", "see @ noon and {#} more",
    "hash {##??#?##??##??#?} done", "token = {?##???#?##?####?##?}", "plain words only here", "room {###}, floor {#}.",
)


def labelled_examples(spark: SparkSession, copies: int = 12, seed: int = 7) -> DataFrame:
    """The labelled table ``(text, kind, start, end)`` of made-up lines; lines without a finding have null spans."""
    draw = np.random.default_rng(seed)

    def fill(form: str) -> str:
        return re.sub(r"[#?]", lambda m: str(draw.integers(1, 10)) if m[0] == "#" else chr(97 + draw.integers(26)), form)

    rows = []
    for _ in range(copies):
        for example in EXAMPLES:
            text, spans = "", []
            for part in re.split(r"(\{[^}]*\})", example):
                kind, _, form = part[1:-1].partition(":") if part[:1] == "{" else ("", "", part)
                if kind in KINDS:
                    spans.append((kind, len(text), len(text) + len(form)))
                elif part[:1] == "{":
                    form = part[1:-1]
                text += fill(form) if part[:1] == "{" else form
            rows += [(text, *s) for s in spans or [(None, None, None)]]
    return spark.createDataFrame(rows, "text string, kind string, start int, end int")


LABELS = ("none", *(f"{part} {kind}" for kind in KINDS for part in ("begin", "inside")))


def train(labelled: DataFrame, max_rows: int = 10_000) -> crf.Crf:
    """Fit the field on a small labelled table ``(text, kind, start, end)``; more than ``max_rows`` rows are refused."""
    rows = labelled.select("text", "kind", "start", "end").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"the labelled table has more than {max_rows} rows")
    by_text: dict[str, list] = {}
    for r in rows:
        by_text.setdefault(r.text or "", []).append(r)
    found, features, places = _sequences(list(by_text))
    labels = np.zeros(len(features), dtype=np.int64)
    for i, marks in enumerate(by_text.values()):
        for r in (r for r in marks if r.kind):
            inside = [
                w for w in range(found.first[i], found.first[i + 1]) if places[w][0] < r.end and places[w][1] > r.start
            ]
            begin = 1 + 2 * KINDS.index(r.kind)
            labels[inside[:1]], labels[inside[1:]] = begin, begin + 1
    k = len(LABELS)
    allowed = np.ones((k + 1, k), dtype=bool)
    for inside in range(2, k, 2):
        allowed[:, inside] = False
        allowed[[inside - 1, inside], inside] = True
    filled = np.append(found.first[:-1][np.diff(found.first) > 0], found.first[-1])
    return crf.train(features, filled, labels, N_FEATURES, allowed)


# ---- search ----------------------------------------------------------------

_CORE = {
    "email": re.compile(r"[^\s@,;:<>()#&$*]+@[^\s@,;:<>()#&$*]*[A-Za-z0-9]"),
    "ip": re.compile(r"[0-9]+(?:\.[0-9]+){3}(?![0-9.]*[0-9])"),
    "card": re.compile(r"[0-9](?:[ .-]?[0-9]){13,18}(?![0-9])"),
    "phone": re.compile(r"[+(]?[0-9][ ().0-9-]*[0-9]"),
}


def field_spans(model: crf.Crf, lines: list[str]) -> list[list[Span]]:
    """Findings of the field in each line. What it labels must still hold a whole
    address or number of that kind: 10 to 15 digits for a phone, a valid check digit for a card."""
    found, features, places = _sequences(lines)
    filled = np.diff(found.first) > 0
    labels = crf.decode(model, features, np.append(found.first[:-1][filled], found.first[-1]))
    out: list[list[Span]] = [[] for _ in lines]
    line_of = found.text_of_word()
    begins = np.flatnonzero(labels % 2 == 1)
    for w in begins:
        to = w + 1
        while to < len(labels) and labels[to] == labels[w] + 1 and line_of[to] == line_of[w]:
            to += 1
        kind, line = KINDS[labels[w] // 2], line_of[w]
        start, end = int(places[w][0]), int(places[to - 1][1])
        core = _CORE[kind].search(lines[line], start, end)
        if core and (kind == "email" or _valid(kind, core[0])):
            out[line].append(Span(kind, *core.span()))
    return out


_MARKS = np.zeros(256, dtype=bool)
_MARKS[[64, *range(48, 58)]] = True


def find_personal_data(docs: DataFrame, model: crf.Crf, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All findings of every text: ``(id, base array<span>, spans array<span>)``.

    ``base`` holds the well-formed findings, ``spans`` these and the field's.
    Places are code points. A null or empty text has none; repeated rows stay.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def make():
        def search(batch: pa.RecordBatch):
            for chunk in textarrays.chunks(batch.column(1)):
                n = len(chunk.bounds) - 1
                marks = np.concatenate([[0], np.cumsum(_MARKS[chunk.data])])[chunk.bounds]
                base: list[list] = [[] for _ in range(n)]
                every: list[list] = [[] for _ in range(n)]
                lines, owners = [], []
                for i in np.flatnonzero(np.diff(marks)):
                    text = chunk.data[chunk.bounds[i] : chunk.bounds[i + 1]].tobytes().decode("utf-8", "replace")
                    base[i] = every[i] = pattern_spans(text)
                    at = 0
                    for line in text.split("\n"):
                        if re.search("[0-9@]", line):
                            lines.append(line)
                            owners.append((i, at))
                        at += len(line) + 1
                if lines:
                    more: dict[int, list[Span]] = {}
                    for (i, at), spans in zip(owners, field_spans(model, lines)):
                        more.setdefault(i, []).extend(Span(s.kind, s.start + at, s.end + at) for s in spans)
                    for i, spans in more.items():
                        every[i] = added(base[i], spans)
                as_rows = lambda found: [[s._asdict() for s in spans] for spans in found]
                yield {id_column: batch.column(0)[chunk.rows], "base": as_rows(base), "spans": as_rows(every)}

        return search

    return tables.map_batches(
        docs.select(id_column, text_column), make, f"`{id_column}` {id_type}, base {SPANS}, spans {SPANS}"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of well-formed findings, and all findings."""
    found = find_personal_data(tables.read(spark, data_dir, "documents"), train(labelled_examples(spark)))
    return report(found, KINDS)
