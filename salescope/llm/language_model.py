"""Score texts with a hashed maximum-entropy language model learned from the corpus.

The probability of a word is that of its class in its context, times that of the
word in its class. Words with the same ending share a class. The class
probabilities are a softmax over weights for three hashed context features: the
word before, the two words before, and the word two places back. Within a class, a
word has a bias and a weight for every word that it was seen after (see
``word_pairs``), so the model grows with the corpus.

The weights of classes are learned in rounds: all tasks add up what they observe
and what the model expects of all texts, and one step moves every weight, until
a step gains little. Word counts are exact. The most frequent words reach the
tasks as one small array, the others are joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import tables, textarrays
from salescope.llm.frequent import look_up, most_frequent
from salescope.llm.word_pairs import pair_scores
from salescope.session import materialize

CLASSES = 32
FEATURES = 3
_BITS = 12
#: Observations that agree with the model, added to every context: they hold back what is seen rarely.
PSEUDO_COUNT = 50
#: Mean gain of a token, in natural logarithms, below which training ends.
LEAST_GAIN = 0.2
_SHAPE = (FEATURES, 1 << _BITS, CLASSES)
_TOKENS_AT_ONCE = 1 << 14
_CHUNK_BYTES = 512 << 10
_BLOCK = 1 << 8  # context buckets in one row of sums
#: The closing token of every text, in class 0, and what stands before the first word.
END, BEGIN = np.uint64(0x656E64), np.uint64(0x626567696E)


class Tokens(NamedTuple):
    """Hashes and classes of all tokens of a chunk, and the first token's number for every text (one more at the end)."""

    hashes: np.ndarray
    classes: np.ndarray
    first: np.ndarray


def tokens(chunk: textarrays.Chunk) -> Tokens:
    """Words at white space in lower case, and one end per text."""
    found = textarrays.words(chunk)
    data = textarrays.LOWER[chunk.data]
    ending = np.zeros(len(found.starts), np.uint32)
    for back in (1, 2, 3):
        at = found.ends - back
        ending = ending * np.uint32(257) + np.where(at >= found.starts, data[np.maximum(at, 0)], 0).astype(np.uint32)
    classes = 1 + (ending * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(CLASSES - 1)
    ends = found.first[1:]
    return Tokens(
        np.insert(textarrays.word_hashes(chunk, found), ends, END),
        np.insert(classes.astype(np.int64), ends, 0),
        found.first + np.arange(len(found.first)),
    )


def words_before(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one and that two places back; texts do not see each other."""
    one, two = np.full(len(t.hashes), BEGIN), np.full(len(t.hashes), BEGIN)
    one[1:], two[2:] = t.hashes[:-1], t.hashes[:-2]
    starts = t.first[:-1]
    one[starts] = two[starts] = BEGIN
    two[starts[np.diff(t.first) > 1] + 1] = BEGIN
    return one, two


def contexts(t: Tokens) -> np.ndarray:
    """Feature x token: the hash bucket of each context feature."""
    one, two = words_before(t)
    shift = np.uint64(64 - _BITS)
    mixed = [textarrays.mix(x) >> shift for x in (one, one * np.uint64(3) + two, two + np.uint64(1))]
    return np.stack(mixed).astype(np.int64)


def class_probabilities(bias: np.ndarray, weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Token x class: the softmax of the bias and the weights of each token's features."""
    x = weights[0][context[0]]
    for f in range(1, FEATURES):
        x += weights[f][context[f]]
    x += bias
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``(key, class, n)``: occurrences of every different token, keyed by its hash."""

    def run(batches):
        keys, classes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for chunk in textarrays.chunks(batch.column(0), _CHUNK_BYTES):
                t = tokens(chunk)
                new, first, n = np.unique(t.hashes, return_index=True, return_counts=True)
                both = np.concatenate([keys, new])
                kinds, sums = np.concatenate([classes, t.classes[first]]), np.concatenate([counts, n])
                order = np.argsort(both, kind="stable")
                begin = np.flatnonzero(np.append(True, np.diff(both[order]) > 0))
                keys, classes = both[order][begin], kinds[order][begin]
                counts = np.add.reduceat(sums[order], begin)
                if len(keys) > 1 << 20:
                    yield _count_rows(keys, classes, counts)
                    keys, classes, counts = keys[:0], classes[:0], counts[:0]
        yield _count_rows(keys, classes, counts)

    rows = docs.select(text_column).mapInArrow(run, "key long, class int, n long")
    return rows.groupBy("key", "class").agg(F.sum("n").alias("n"))


def _count_rows(keys: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(classes.astype(np.int32)), pa.array(counts)], names=["key", "class", "n"]
    )


def _sums(docs: DataFrame, bias: np.ndarray, weights, text_column: str) -> np.ndarray:
    """Observed and expected class counts for every bucket of every feature, over all texts."""

    def observe(batches):
        w = weights.value
        seen, expected = np.zeros(_SHAPE, np.float32), np.zeros(_SHAPE, np.float32)
        for batch in batches:
            for chunk in textarrays.chunks(batch.column(0), _CHUNK_BYTES):
                t = tokens(chunk)
                context = contexts(t)
                for f in range(FEATURES):
                    cell = context[f] * CLASSES + t.classes
                    seen[f] += np.bincount(cell, minlength=seen[f].size).reshape(seen[f].shape)
                for at in range(0, len(t.hashes), _TOKENS_AT_ONCE):
                    part = context[:, at : at + _TOKENS_AT_ONCE]
                    p = class_probabilities(bias, w, part)
                    for f in range(FEATURES):
                        order = np.argsort(part[f].astype(np.int16), kind="stable")
                        bucket = part[f][order]
                        begin = np.flatnonzero(np.append(True, np.diff(bucket) > 0))
                        expected[f][bucket[begin]] += np.add.reduceat(p[order], begin, axis=0)
        both = np.stack([seen, expected], axis=2).reshape(-1, _BLOCK, 2, CLASSES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(both)), pa.int32()), pa.array([b.tobytes() for b in both], pa.binary())],
            names=["block", "sums"],
        )

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(sums, np.float32)
                total[block] = total[block] + part if block in total else part.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
            names=["block", "sums"],
        )

    schema = "block int, sums binary"
    rows = docs.select(text_column).mapInArrow(observe, schema).repartition("block").mapInArrow(add, schema).collect()
    total = np.zeros((FEATURES << _BITS >> 8, _BLOCK, 2, CLASSES))
    for r in rows:
        total[r["block"]] = np.frombuffer(r["sums"]).reshape(total.shape[1:])
    return total.reshape(FEATURES, 1 << _BITS, 2, CLASSES)


def train_contexts(
    docs: DataFrame, bias: np.ndarray, text_column: str = "text", least_gain: float = LEAST_GAIN
) -> np.ndarray:
    """Weights of the context features, by gradient steps that each take in all texts.

    The gradient of a weight is what was observed less what was expected. The
    step is scaled as in generalised iterative scaling, which needs no learning
    rate: the logarithm of their ratio, shared among the features. The gradient
    also tells how much a step raises the mean log probability of a token's
    class; the first step that promises less than ``least_gain`` is the last.
    """
    weights = np.zeros(_SHAPE, np.float32)
    prior = PSEUDO_COUNT * np.exp(bias)
    gain = np.inf
    while gain >= least_gain:
        sent = docs.sparkSession.sparkContext.broadcast(weights)
        total = _sums(docs, bias, sent, text_column)
        sent.unpersist()
        seen, expected = total[:, :, 0], total[:, :, 1]
        step = np.log((seen + prior) / (expected + prior)) / (FEATURES - 1)
        weights = weights + step.astype(np.float32)
        gain = float(((seen - expected) * step).sum()) / max(seen[0].sum(), 1)
    return weights


def score_texts(
    docs: DataFrame,
    training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent_words: int = 1 << 19,
) -> DataFrame:
    """The base-10 log probability of every text under a model of the ``training`` rows.

    Columns: the id; ``n_tokens`` with the end of the text; ``n_known``, those
    seen in training; ``train_tokens``; ``base_score`` by single word counts
    with half an occurrence added to each word and to one unknown word; and
    ``score`` by the context model, in which all but the ``frequent_words`` most
    frequent words have no weights for the word before. A null or empty text is
    one end. Repeated rows are scored each. Without training rows all words are
    equally unknown. ``docs`` is read several times and must give its rows in
    the same order each time, as a table does.
    """
    spark = docs.sparkSession
    learned = docs.where(training)
    counts = materialize(count_words(learned, text_column), "word_counts")
    mass, sizes = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        mass[r["class"]], sizes[r["class"]] = r["n"], r["v"]
    total, size = int(mass.sum()), int(sizes.sum())
    class_mass = mass + 0.5 * (sizes + 1)
    bias = np.log(class_mass / class_mass.sum()).astype(np.float32)
    weights = spark.sparkContext.broadcast(train_contexts(learned, bias, text_column))
    frequent = spark.sparkContext.broadcast(most_frequent(counts, frequent_words))

    def run(batches):
        w, (keys, n) = weights.value, frequent.value
        for batch in batches:
            for chunk in textarrays.chunks(batch.column(1), _CHUNK_BYTES):
                t = tokens(chunk)
                context, starts = contexts(t), t.first[:-1]
                row = batch.column(0)[chunk.rows].to_numpy()
                p = np.empty(len(t.hashes))
                for at in range(0, len(p), _TOKENS_AT_ONCE):
                    part = slice(at, at + _TOKENS_AT_ONCE)
                    chosen = class_probabilities(bias, w, context[:, part])
                    p[part] = chosen[np.arange(len(chosen)), t.classes[part]]
                in_class = np.log10(np.maximum(p, 1e-30)) - np.log10(class_mass)[t.classes]
                c = look_up(keys, n, t.hashes)
                known = np.where(c > 0, np.log10(c + 0.5), 0.0)
                yield _part_rows(
                    row,
                    # No word: a key that spreads the rows, with nothing to look up.
                    textarrays.mix(row.astype(np.uint64)),
                    np.zeros(len(row), np.int64),
                    np.diff(t.first),
                    np.add.reduceat((c > 0).astype(np.int64), starts),
                    np.add.reduceat(known, starts),
                    np.add.reduceat(in_class, starts),
                )
                rare = np.flatnonzero(c == 0)
                text = np.searchsorted(t.first, rare, side="right") - 1
                order = np.lexsort((t.hashes[rare], text))
                text, word = text[order], t.hashes[rare][order]
                begin = np.flatnonzero(np.append(True, (np.diff(text) > 0) | (word[1:] != word[:-1]))[: len(word)])
                none = np.zeros(len(begin), np.int64)
                yield _part_rows(
                    row[text[begin]], word[begin], np.diff(np.append(begin, len(word))), none, none, none * 0.0, none * 0.0
                )

    def with_shares(chunk):
        t = tokens(chunk)
        c = look_up(*frequent.value, t.hashes)
        return words_before(t)[0], t.hashes, t.classes, np.where(c > 0, (c + 0.5) / class_mass[t.classes], 0), t.first

    numbered = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("learn")
    ).withColumn("row", F.monotonically_increasing_id())
    parts = numbered.select("row", "text").mapInArrow(
        run, "row long, key long, times long, n_tokens long, n_known long, known double, in_class double"
    )
    rare_counts = counts.select("key", F.col("n").alias("c"))
    seen = F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0)
    summed = (
        parts.join(rare_counts, "key", "left")
        .groupBy("row")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + seen).alias("n_known"),
            F.sum(F.col("known") + F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("words"),
            F.sum("in_class").alias("in_class"),
        )
    )
    pairs = pair_scores(numbered, with_shares, total)
    base = F.col("words") - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (size + 1)))
    return numbered.select("row", "id").join(summed, "row").join(pairs, "row").select(
        F.col("id").alias(id_column),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("words") + F.col("in_class") + F.col("pairs")).alias("score"),
    )


def _part_rows(*columns: np.ndarray) -> pa.RecordBatch:
    names = ["row", "key", "times", "n_tokens", "n_known", "known", "in_class"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names
    )


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 1


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    scored = score_texts(tables.read(spark, data_dir, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])
