"""Find credentials left in texts with regular-expression rules and a trigram index.

Searching every text with every rule is slow. Each rule's expression is read
once to derive what its matches must contain: a Boolean query over trigrams of
lower-cased text. The texts of a batch are indexed by those trigrams, the
postings are intersected and united as the query says, and only the texts that
remain are searched. A rule whose matches share no trigram, such as a long
hexadecimal number, is searched for in every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salescope.llm import tables, textarrays
from salescope.llm.spans import SPANS, Span, added, report


class Rule(NamedTuple):
    """``group`` of a match must have at least ``least`` characters; shorter matches are dropped, not retried."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


#: General credentials, always reported.
BASE_RULES = (
    Rule(
        "assign",
        r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=8,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
)

#: Formats of well-known issuers, reported where no base finding lies.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", least=39),
    Rule("payment_key", r"sk_live_[A-Za-z0-9]+", least=24),
)


# ---- Boolean trigram queries ----------------------------------------------

#: A query is a set of alternatives, each a set of trigrams that must all occur. An empty alternative holds always.
Query = frozenset[frozenset[str]]
_ALWAYS: Query = frozenset([frozenset()])
_MOST_STRINGS = 64


def _both(a: Query, b: Query) -> Query:
    return _simple(x | y for x in a for y in b)


def _simple(alternatives: Iterable[frozenset[str]]) -> Query:
    """Without alternatives that ask for more than another one does."""
    kept = set(alternatives)
    return frozenset(x for x in kept if not any(y < x for y in kept))


def _trigrams(strings: frozenset[str]) -> Query:
    return _simple(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _options(item) -> frozenset[str] | None:
    """The few exact strings that a part of an expression stands for, or None."""
    code, value = item
    if code is op.LITERAL:
        return frozenset([chr(value).lower()])
    if code is op.IN and all(c is op.LITERAL for c, _ in value):
        return frozenset(chr(v).lower() for _, v in value)
    return None


def _join(a: frozenset[str], b: frozenset[str]) -> frozenset[str] | None:
    both = frozenset(x + y for x in a for y in b)
    return both if len(both) <= _MOST_STRINGS else None


def _derive(items) -> tuple[frozenset[str] | None, Query]:
    """The exact strings of an expression, if few, and else what all its matches contain."""
    query, run, exact = _ALWAYS, frozenset([""]), True

    def end_run():
        nonlocal query, run, exact
        query, run, exact = _both(query, _trigrams(run)), frozenset([""]), False

    for code, value in items:
        strings, inner = _options((code, value)), _ALWAYS
        if code is op.SUBPATTERN:
            strings, inner = _derive(value[3])
        elif code is op.BRANCH:
            parts = [_derive(x) for x in value[1]]
            if all(s is not None for s, _ in parts):
                strings = frozenset().union(*(s for s, _ in parts))
            else:
                inner = _simple(x for s, q in parts for x in (q if s is None else _trigrams(s)))
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            low, high, part = value
            s, q = _derive(part)
            if high == 1 and s is not None:
                strings = s | {""}
            elif low:
                inner = q if s is None else _trigrams(s)
        elif code in (op.AT, op.ASSERT, op.ASSERT_NOT):
            strings = frozenset([""])
        joined = _join(run, strings) if strings is not None else None
        if joined is None:
            end_run()
            query = _both(query, inner)
            joined = strings if strings is not None and len(strings) <= _MOST_STRINGS else frozenset([""])
        run = joined
    if exact:
        return run, _ALWAYS
    end_run()
    return None, query


def trigram_query(pattern: str) -> Query:
    """Trigrams that lower-cased text holds wherever ``pattern`` matches; one empty alternative if there are none."""
    strings, query = _derive(parser.parse(pattern, re.ASCII))
    return query if strings is None else _trigrams(strings)


# ---- index and search ------------------------------------------------------


class Scanner:
    """Searches chunks of texts with a list of rules."""

    def __init__(self, base: Iterable[Rule], more: Iterable[Rule]):
        self.rules = [(r, r.compiled(), trigram_query(r.pattern), i) for i, rs in enumerate((base, more)) for r in rs]
        grams = sorted({g for _, _, q, _ in self.rules for x in q for g in x})
        if len(grams) > 60_000:
            raise ValueError("the rules hold too many different trigrams")
        self.number = {g: i for i, g in enumerate(grams, 1)}
        self.table = np.zeros(1 << 24, dtype=np.uint16)
        for gram, i in self.number.items():
            a, b, c = gram.encode("latin-1")
            self.table[a << 16 | b << 8 | c] = i

    def postings(self, chunk: textarrays.Chunk) -> dict[int, np.ndarray]:
        """For each trigram of the rules, the texts of the chunk that hold it, in order."""
        if len(chunk.data) < 3:
            return {}
        low = textarrays.LOWER[chunk.data].astype(np.uint32)
        ids = self.table[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
        at = np.flatnonzero(ids)
        text = np.searchsorted(chunk.bounds, at, side="right") - 1
        inside = at + 3 <= chunk.bounds[text + 1]
        keys = np.unique(ids[at[inside]].astype(np.int64) << 32 | text[inside])
        gram, texts = keys >> 32, keys & 0xFFFFFFFF
        cuts = np.flatnonzero(np.diff(gram)) + 1
        return {int(gram[p]): part for p, part in zip([0, *cuts], np.split(texts, cuts)) if len(part)}

    def candidates(self, query: Query, postings: dict[int, np.ndarray], n: int) -> np.ndarray:
        """Texts that the query cannot rule out."""
        none, found = np.zeros(0, dtype=np.int64), []
        for alternative in query:
            lists = sorted((postings.get(self.number[g], none) for g in alternative), key=len)
            texts = lists[0] if lists else np.arange(n)
            for other in lists[1:]:
                texts = np.intersect1d(texts, other, assume_unique=True)
            found.append(texts)
        return np.unique(np.concatenate(found))

    def search(self, chunk: textarrays.Chunk) -> tuple[list[list[Span]], list[list[Span]]]:
        """Base findings and all findings of every text, in code points."""
        n = len(chunk.bounds) - 1
        texts: dict[int, str] = {}
        found: tuple[list, list] = ([[] for _ in range(n)], [[] for _ in range(n)])
        postings = self.postings(chunk)
        for rule, pattern, query, level in self.rules:
            for i in self.candidates(query, postings, n):
                if i not in texts:
                    texts[i] = chunk.data[chunk.bounds[i] : chunk.bounds[i + 1]].tobytes().decode("utf-8", "replace")
                for m in pattern.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[level][i].append(Span(rule.kind, *m.span()))
        return found[0], [added(base, more) for base, more in zip(*found)]


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    base: Iterable[Rule] = BASE_RULES,
    more: Iterable[Rule] = ISSUER_RULES,
) -> DataFrame:
    """Credentials in every text: ``(id, base array<span>, spans array<span>)``.

    ``base`` holds what the base rules find, ``spans`` also what the further
    rules find elsewhere. Places are code points of the whole match. A null or
    empty text has none; repeated rows stay.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    base, more = tuple(base), tuple(more)

    def make():
        scanner = Scanner(base, more)

        def search(batch: pa.RecordBatch):
            for chunk in textarrays.chunks(batch.column(1)):
                found = scanner.search(chunk)
                columns = [[[s._asdict() for s in spans] for spans in part] for part in found]
                yield {id_column: batch.column(0)[chunk.rows], "base": columns[0], "spans": columns[1]}

        return search

    return tables.map_batches(
        docs.select(id_column, text_column), make, f"`{id_column}` {id_type}, base {SPANS}, spans {SPANS}"
    )


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in the text replaced by ``mask``; null texts stay null."""
    place = docs.columns.index(text_column)
    kind = docs.schema

    def run(batches):
        scanner = Scanner(BASE_RULES, ISSUER_RULES)
        for batch in batches:
            texts = batch.column(place)
            out = texts.to_pylist()
            for chunk in textarrays.chunks(texts, 512 << 10):
                for i, spans in enumerate(scanner.search(chunk)[1], chunk.rows.start):
                    at = len(out[i]) if spans else 0
                    for s in sorted(spans, key=lambda s: (s.end, s.start), reverse=True):
                        if s.start < at:
                            out[i] = out[i][: s.start] + mask + out[i][min(s.end, at) :]
                            at = s.start
            yield batch.set_column(place, batch.schema.field(place), pa.array(out, type=texts.type))

    return docs.mapInArrow(run, kind)


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and digest of the general ones, and all findings."""
    kinds = [r.kind for r in BASE_RULES]
    found = find_secrets(tables.read(spark, data_dir, "documents"))
    return report(found, kinds, more_kinds=[r.kind for r in ISSUER_RULES])
