"""What a word says about the next one: a weight for every pair of neighbouring words of a corpus.

Within its class, the probability of a word after another is its share of the
class times ``exp(weight)``, divided by the sum over the class. Only pairs that
occur have a weight. With ``PRIOR`` occurrences that follow the shares added to
every context, the best weights follow from counts: ``log(1 + n / (PRIOR *
share))`` for a pair seen ``n`` times, and the sum is ``1 + m / PRIOR`` for a
word followed ``m`` times by the class.

There are as many weights as the corpus has different pairs, so no task holds
them all. They are cut into parts by the hash of the pair. Texts are sent to
the parts as arrays of hashes, many texts at once. Each part adds up its weights
for every text and answers with arrays too, which are then summed: a text has
pairs in nearly every part, so a row for each would be as many as texts times parts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm import textarrays

PRIOR = 30
#: Words of the corpus for one part.
_PART_WORDS = 1 << 21
_HELD = 1 << 21  # pairs that a task counts before it sends them
_GROUP_WORDS = 1 << 19  # words of the texts that are sent together
#: A key has 48 bits: 28 for the word before and the class, then 20 for the word, 0 if it has no weights.
_WORD_BITS = np.uint64(20)
_SCHEMA = "part long, keys binary, n binary, shares binary, rows binary, group long"
_ANSWERS = "group long, rows binary, sums binary"


def pair_keys(
    before: np.ndarray, words: np.ndarray, classes: np.ndarray, weighted: np.ndarray, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """The part and the key of every word after another; all that follow a word in one class are neighbours."""
    context = textarrays.mix(before * np.uint64(7) + classes.astype(np.uint64))
    word = np.where(weighted, 1 + textarrays.mix(words) % np.uint64((1 << 20) - 1), 0).astype(np.uint64)
    part = (context >> np.uint64(28)) % np.uint64(parts)
    return part.astype(np.int64), (context & np.uint64((1 << 28) - 1)) << _WORD_BITS | word


def _packed(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys.view(np.uint16).reshape(-1, 4)[:, :3])


def _unpacked(cell: pa.Buffer) -> np.ndarray:
    parts = np.frombuffer(cell, np.uint16).reshape(-1, 3)
    keys = np.zeros((len(parts), 4), np.uint16)
    keys[:, :3] = parts
    return keys.reshape(-1).view(np.uint64)


def _by_part(part: np.ndarray, keys: np.ndarray, group: int | None = None, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with the arrays of its keys; ``group`` names the texts that they are from."""
    order = np.argsort(part.astype(np.uint16) if len(part) and part.max() < 1 << 16 else part, kind="stable")
    part = part[order]
    cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)]), len(part))
    columns["keys"] = _packed(keys)
    rows = {"part": pa.array(part[cuts[:-1]])}
    for name in ("keys", "n", "shares", "rows"):
        values = columns[name][order] if name in columns else None
        cells = [None if values is None else values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        rows[name] = pa.array(cells, pa.binary())
    rows["group"] = pa.array([group] * len(rows["part"]), pa.int64())
    return pa.RecordBatch.from_pydict(rows)


def _counted(part: list[np.ndarray], keys: list[np.ndarray], shares: list[np.ndarray]) -> pa.RecordBatch:
    part, keys, shares = map(np.concatenate, (part, keys, shares))
    order = np.lexsort((part, keys))
    part, keys = part[order], keys[order]
    begin = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (part[1:] != part[:-1])))
    n = np.diff(np.append(begin, len(keys))).astype(np.uint32)
    return _by_part(part[begin], keys[begin], n=n, shares=shares[order[begin]])


class Weights:
    """The weights of one part, from its keys, their counts, and the logarithms of the words' shares."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, shares: np.ndarray):
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.keys = keys[begin]
        if not len(keys):
            return
        n = np.add.reduceat(n[order].astype(np.float64), begin)
        context = self.keys >> _WORD_BITS
        first = np.append(True, context[1:] != context[:-1])
        followed = np.add.reduceat(n, np.flatnonzero(first))[np.cumsum(first) - 1]
        self.context = -np.log10(1 + followed / PRIOR)
        self.pair = np.log10(1 + n / (PRIOR * np.exp(shares[order[begin]].astype(np.float64))))

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        """The base-10 logarithm by which each word before changes a probability."""
        out = np.zeros(len(wanted))
        if len(self.keys):
            after = np.searchsorted(self.keys, wanted)
            for at in (np.maximum(after - 1, 0), np.minimum(after, len(self.keys) - 1)):
                same = self.keys[at] >> _WORD_BITS == wanted >> _WORD_BITS
                out[same] = self.context[at[same]]
            same = self.keys[at] == wanted
            out[same] += self.pair[at[same]]
        return out


def _grouped(part: list[np.ndarray], keys: list[np.ndarray], rows: list[np.ndarray]) -> pa.RecordBatch:
    """The words of a group of texts for every part; the first text's row names the group."""
    return _by_part(np.concatenate(part), np.concatenate(keys), int(rows[0][0]), rows=np.concatenate(rows))


def _answers(batches):
    """What a part adds to the texts of each group, from rows sorted by part, counts before texts."""
    part, counts, known = None, [], None
    for batch in batches:
        groups, rows, sums = [], [], []
        for own, keys, n, shares, texts, group in zip(*batch.columns):
            if own.as_py() != part:
                part, counts, known = own.as_py(), [], None
            keys = _unpacked(keys.as_buffer())
            if not texts.is_valid:
                counts.append((keys, np.frombuffer(n.as_buffer(), np.uint32), np.frombuffer(shares.as_buffer(), np.float16)))
                continue
            if known is None:
                none = (np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.float16))
                known, counts = Weights(*map(np.concatenate, zip(none, *counts))), []
            texts = np.frombuffer(texts.as_buffer(), np.int64)
            begin = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))
            groups.append(group.as_py())
            rows.append(texts[begin].tobytes())
            sums.append(np.add.reduceat(known(keys), begin).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups, pa.int64()), pa.array(rows, pa.binary()), pa.array(sums, pa.binary())],
            names=["group", "rows", "sums"],
        )


def _summed(batches):
    """``(row, pairs)`` of every text, from the answers of all parts sorted by group."""
    group, rows, sums = None, [], []

    def total():
        texts, place = np.unique(np.concatenate(rows), return_inverse=True)
        pairs = np.bincount(place, np.concatenate(sums))
        return pa.RecordBatch.from_arrays([pa.array(texts), pa.array(pairs)], names=["row", "pairs"])

    for batch in batches:
        for own, texts, added in zip(*batch.columns):
            if rows and own.as_py() != group:
                yield total()
                rows, sums = [], []
            group = own.as_py()
            rows.append(np.frombuffer(texts.as_buffer(), np.int64))
            sums.append(np.frombuffer(added.as_buffer()))
    if rows:
        yield total()


def pair_scores(texts: DataFrame, tokens_of: Callable, corpus_words: int) -> DataFrame:
    """``(row, pairs)``: what the pairs of each text add to its base-10 log probability.

    ``texts`` has the columns row (different for every text), learn (whether its pairs count) and text.
    ``tokens_of`` gives for a chunk of texts: the word before each word, the
    words, their classes, their shares of the class, and the first word's number
    for every text. A share of 0 marks words without weights of their own.
    """
    parts = -(-corpus_words // _PART_WORDS) or 1

    def run(batches):
        held, size = ([], [], []), 0
        group, words_in_group = ([], [], []), 0
        for batch in batches:
            for chunk in textarrays.chunks(batch.column(2), 512 << 10):
                before, words, classes, share, first = tokens_of(chunk)
                lengths = np.diff(first)
                part, keys = pair_keys(before, words, classes, share > 0, parts)
                for whole, new in zip(group, (part, keys, np.repeat(batch.column(0)[chunk.rows].to_numpy(), lengths))):
                    whole.append(new)
                words_in_group += len(keys)
                if words_in_group > _GROUP_WORDS:
                    yield _grouped(*group)
                    group, words_in_group = ([], [], []), 0
                learn = batch.column(1)[chunk.rows].to_numpy(zero_copy_only=False)
                at = np.flatnonzero(np.repeat(learn, lengths) & (share > 0))
                # Rounded up, so that the probabilities of a class never exceed 1 in sum.
                log_share = np.nextafter(np.log(share[at]).astype(np.float16), np.float16(0))
                for whole, new in zip(held, (part[at], keys[at], log_share)):
                    whole.append(new)
                size += len(at)
                if size > _HELD:
                    yield _counted(*held)
                    held, size = ([], [], []), 0
        if words_in_group:
            yield _grouped(*group)
        if size:
            yield _counted(*held)

    dealt = texts.select("row", "learn", "text").mapInArrow(run, _SCHEMA).repartition("part")
    answers = dealt.sortWithinPartitions("part", dealt["rows"].isNotNull()).mapInArrow(_answers, _ANSWERS)
    return answers.repartition("group").sortWithinPartitions("group").mapInArrow(_summed, "row long, pairs double")
