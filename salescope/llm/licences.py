"""Find licence notices and identifier tags in texts, and judge what they allow.

An Aho-Corasick automaton over words finds every notice phrase in one pass.
Where it finds an identifier tag, the licence expression after it is parsed by
a shunting yard with the operators ``and``, ``or`` and ``with`` and evaluated.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salescope.llm import tables, textarrays

#: Words are runs of digits, letters a-z and characters beyond ASCII, after lower-casing.
WORD = np.zeros(256, dtype=bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Notices that are always reported.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further notices.
PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons zero": "cc0",
    "all rights reserved": "reserved",
}

TAG = "spdx license identifier"

#: How freely a text may be used, by the first part of its label: 1 with attribution, less with more conditions.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "bsl": 1.0, "cc0": 1.0, "cc-by": 1.0, "unlicense": 1.0,
    "mpl": 0.7, "epl": 0.7, "lgpl": 0.7, "gpl": 0.5, "agpl": 0.4, "cc-by-sa": 0.5, "cc-by-nd": 0.3, "cc-by-nc": 0.2,
    "reserved": 0.1,
}
UNKNOWN = 0.1
#: A linking or similar exception lifts a copyleft licence to this.
WITH_EXCEPTION = 0.7

_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    """The value of the longest known beginning of a licence identifier."""
    known = [k for k in FREEDOM if label == k or label.startswith(f"{k}-")]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def parse_expression(text: str) -> tuple[list[str], float] | None:
    """Licence identifiers of the expression at the beginning of ``text``, and how free it is.

    ``with`` binds closest, then ``and`` (both apply: the less free counts), then
    ``or`` (a choice: the freer counts). Reading stops where the expression
    ends; None if there is none or its brackets do not match.
    """
    output: list[tuple[float, tuple[str, ...]]] = []
    waiting: list[str] = []
    operand_next, at = True, 0

    def apply() -> None:
        operator, (b, right), (a, left) = waiting.pop(), output.pop(), output.pop()
        if operator == "with":
            output.append((max(a, WITH_EXCEPTION), left))
        else:
            output.append(((min if operator == "and" else max)(a, b), left + right))

    while m := _TOKEN.match(text, at):
        word = m[1].lower()
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word != ")" and word not in _BINDS:
            label = word.rstrip(".")
            output.append((freedom(label), (label,)))
            operand_next = False
        elif not operand_next and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand_next and word in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                apply()
            waiting.append(word)
            operand_next = True
        else:
            break
        at = m.end()
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    value, labels = output[0]
    return list(labels), value


class Finder:
    """Finds phrases in chunks of texts. Only words that occur in some phrase reach the automaton."""

    def __init__(self):
        phrases = [*((p, label, True) for p, label in BASE_PHRASES.items())]
        phrases += [(p, label, False) for p, label in PHRASES.items()] + [(TAG, None, False)]
        vocabulary = sorted({w for p, _, _ in phrases for w in p.split()})
        [chunk] = textarrays.chunks(pa.array(vocabulary))
        hashes = textarrays.word_hashes(chunk, textarrays.words(chunk, WORD))
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], order + 1
        number = {w: i for i, w in enumerate(vocabulary, 1)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for phrase, label, base in phrases:
            key = tuple(number[w] for w in phrase.split())
            self.automaton.add_word(key, (len(key), label, base))
        self.automaton.make_automaton()

    def find(self, chunk: textarrays.Chunk, found: textarrays.Words):
        """Yield ``(text, first word, last word, label, base)`` of every phrase; words count through the chunk."""
        hashes = textarrays.word_hashes(chunk, found)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at = np.flatnonzero(self.hashes[place] == hashes)
        if not len(at):
            return
        text = np.searchsorted(found.first, at, side="right") - 1
        gap = np.ones(len(at), dtype=bool)
        gap[1:] = (np.diff(at) > 1) | (np.diff(text) > 0)
        # A 0, which is no word's number, keeps phrases from reaching over other words or into the next text.
        position = np.arange(len(at)) + np.cumsum(gap)
        feed = np.zeros(position[-1] + 1, dtype=np.int64)
        feed[position] = self.ids[place[at]]
        word_at = np.zeros(len(feed), dtype=np.int64)
        word_at[position] = np.arange(len(at))
        for end, (length, label, base) in self.automaton.iter(tuple(feed.tolist())):
            last = word_at[end]
            yield int(text[last]), int(at[last]) - length + 1, int(at[last]), label, base


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every text.

    Columns: the id; ``n_words``; ``n_base`` places of base phrases with
    ``first_word`` and ``last_word``, the words at which the first and last of
    them begin (null without any); ``base_labels`` and ``labels``, distinct and
    sorted; and ``score``, how freely the text may be used: the least free of
    its notices and expressions counts, and 0 means that it names no licence.
    A null or empty text has no words. Repeated rows stay.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def make():
        finder = Finder()

        def search(batch: pa.RecordBatch):
            for chunk in textarrays.chunks(batch.column(1)):
                n = len(chunk.bounds) - 1
                found = textarrays.words(chunk, WORD)
                begins: list[list[int]] = [[] for _ in range(n)]
                base: list[set] = [set() for _ in range(n)]
                every: list[set] = [set() for _ in range(n)]
                values: list[list[float]] = [[] for _ in range(n)]
                for i, first, last, label, is_base in finder.find(chunk, found):
                    if label is None:
                        rest = chunk.data[found.ends[last] : chunk.bounds[i + 1]].tobytes().decode("utf-8", "replace")
                        parsed = parse_expression(rest.partition("\n")[0].lstrip(" \t:=\"'"))
                        if parsed:
                            every[i].update(parsed[0])
                            values[i].append(parsed[1])
                        continue
                    every[i].add(label)
                    values[i].append(freedom(label))
                    if is_base:
                        base[i].add(label)
                        begins[i].append(first - int(found.first[i]))
                yield {
                    id_column: batch.column(0)[chunk.rows],
                    "n_words": np.diff(found.first),
                    "n_base": [len(b) for b in begins],
                    "first_word": [min(b, default=None) for b in begins],
                    "last_word": [max(b, default=None) for b in begins],
                    "base_labels": [",".join(sorted(x)) for x in base],
                    "labels": [",".join(sorted(x)) for x in every],
                    "score": [min(v, default=0.0) for v in values],
                }

        return search

    return tables.map_batches(
        docs.select(id_column, text_column),
        make,
        f"`{id_column}` {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licences(tables.read(spark, data_dir, "documents"))
