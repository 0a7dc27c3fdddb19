"""Score texts for toxicity without holding the mention of a group against them.

A text is the set of its words and of their first three to seven bytes, so other
endings of a word count too. A logistic regression over the features that tell
labelled texts apart best gives the score.

In labelled texts, groups of people are often mentioned where they are insulted,
and a classifier learns the group instead of the insult. So in every labelled
text that names a group, the name is swapped for that of a similar group, and
training penalises the squared change of the score (before the logistic
function). What is left is evidence that does not depend on who is meant.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import tables, textarrays
from salescope.session import materialize

#: Names of groups; any of a line can stand for any other of that line.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("women", "men"),
    ("woman", "man"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("christen", "muslime", "juden", "hindus", "atheisten"),
    ("frauen", "männer"),
    ("chrétiens", "musulmans", "juifs", "hindous", "athées"),
    ("femmes", "hommes"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "ateos"),
    ("mujeres", "hombres"),
)
_PREFIXES = (3, 4, 5, 6, 7)
_CHUNK = 512 << 10

#: Words are runs of ASCII letters and of bytes beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True


class Classifier(NamedTuple):
    """``features``: hashes, rising; the weight of each; and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(chunk: textarrays.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and beginning of a word, repeats included."""
    found = textarrays.words(chunk, _IN_WORD)
    size, text = found.ends - found.starts, found.text_of_word()
    starts, ends, texts = [found.starts], [found.ends], [text]
    for k in _PREFIXES:
        longer = size > k
        starts.append(found.starts[longer])
        ends.append(found.starts[longer] + k)
        texts.append(text[longer])
    codes = textarrays.BYTE_CODES[textarrays.LOWER][chunk.data]
    hashes = textarrays.span_hashes(codes, np.concatenate(starts), np.concatenate(ends))
    hashes[: len(size)] ^= np.uint64(1)  # a whole word is not the beginning of a longer one
    return np.concatenate(texts), hashes


def _known(chunk: textarrays.Chunk, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and place in ``vocabulary`` of every feature in it, each once per text, text by text."""
    text, hashes = features(chunk)
    if not len(vocabulary):
        return text[:0], text[:0]
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    own = vocabulary[place] == hashes
    both = np.unique(text[own] * len(vocabulary) + place[own])
    return both // len(vocabulary), both % len(vocabulary)


def swapped(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, step: int = 1) -> str:
    """``text`` with every name of a group replaced by the one ``step`` places further in its line, in lower case."""
    following = {t: line[(i + 1 + (step - 1) % (len(line) - 1)) % len(line)] for line in terms for i, t in enumerate(line)}
    pattern = r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(following, key=len, reverse=True))) + r")(?!\w)"
    return re.sub(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)


def _sample(docs: DataFrame, labels: DataFrame, id_column: str, label_column: str, rows: int) -> DataFrame:
    """``(id, toxic, weight, text)``: about ``rows`` labelled texts, half of them toxic if there are so many.

    ``weight`` is how many labelled texts one of the sample stands for.
    """
    known = labels.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("toxic")
    )
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("toxicity sample")), F.lit(1 << 30)) / float(1 << 30)
    part = {toxic: min(1.0, rows / 2 / size) for toxic, size in sizes.items()}
    share = F.when(F.col("toxic"), part.get(True, 1.0)).otherwise(part.get(False, 1.0))
    # Twice the expected number is never reached, so what is sent to all tasks has a fixed bound.
    chosen = known.where(draw < share).withColumn("weight", 1 / share).limit(2 * rows)
    return docs.join(F.broadcast(chosen), "id")


def _vocabulary(sample: DataFrame, size: int, least: int) -> np.ndarray:
    """Hashes of the features that tell toxic texts from others best, rising."""

    def count(batches):
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in textarrays.chunks(batch.column(1), _CHUNK):
                text, hashes = features(chunk)
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.append(True, (np.diff(text) > 0) | (hashes[1:] != hashes[:-1]))[: len(text)]
                keys, which = np.unique(hashes[new], return_inverse=True)
                bad = np.bincount(which, toxic[chunk.rows][text[new]], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(bad), pa.array(np.bincount(which, minlength=len(keys)) - bad)],
                    names=["key", "bad", "good"],
                )

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    rate = [(F.col(c) + 0.5) / (totals.get(toxic, 0) + 1.0) for c, toxic in (("bad", True), ("good", False))]
    counts = sample.select("toxic", "text").mapInArrow(count, "key long, bad long, good long")
    counts = counts.groupBy("key").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(F.col("bad") + F.col("good") >= least)
    evidence = F.abs(F.log(rate[0] / rate[1])) * F.sqrt(F.col("bad") + F.col("good"))
    best = counts.orderBy(evidence.desc(), "key").limit(size).select("key").toArrow()
    return np.sort(best["key"].to_numpy().astype(np.int64).view(np.uint64))


def _minimum(rows, cols, n, size, toxic, weight, changed, change_cols, change, fairness, decay, steps):
    """Weights and bias of least loss, by gradient steps with momentum whose length adapts to each weight."""
    w, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    prior = np.clip(np.average(toxic, weights=weight), 1e-4, 1 - 1e-4)
    w[-1] = np.log(prior / (1 - prior))
    share, decay = weight / weight.sum(), decay / n
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(rows, w[cols], n) + w[-1], -30, 30)
        off = share * (1 / (1 + np.exp(-z)) - toxic)
        gradient = np.append(np.bincount(cols, off[rows], size) + decay * w[:-1], off.sum())
        if len(changed):
            moved = np.bincount(changed, change * w[change_cols], n)
            gradient[:-1] += fairness * 2 * np.bincount(change_cols, change * (share * moved)[changed], size)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8) * min(1.0, 2 * (1 - step / (steps + 1)))
    return w[:-1], float(w[-1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sample_rows: int = 20000,
    vocabulary: int = 2048,
    least_texts: int = 3,
    fairness: float = 10.0,
    decay: float = 0.3,
    steps: int = 300,
) -> Classifier:
    """Learn from labelled texts.

    The fit uses about ``sample_rows`` labelled texts, chosen by a hash of the id,
    and the ``vocabulary`` features that differ most between toxic texts and
    others and occur in ``least_texts`` of the sample. ``fairness`` is the weight
    of the penalty for score changes when names of groups are swapped; 0 turns it
    off. ``decay`` is how much large weights cost compared with one text's error.
    Texts without label do not count, null texts are empty. Without labels
    every score is 0.5.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = materialize(_sample(source, labels, id_column, label_column, sample_rows).select("toxic", "weight", "text"), "toxicity_sample")
    keys = _vocabulary(sample, vocabulary, least_texts)

    def make():
        def look(batch: pa.RecordBatch):
            for part in textarrays.chunks(batch.column(2), _CHUNK):
                texts = batch.column(2)[part.rows]
                others = [swapped(t, terms, 1 + i % 7) for i, t in enumerate(texts.to_pylist())]
                lists = []
                for chunks in ([part], textarrays.chunks(pa.array(others, pa.large_string()), 1 << 62)):
                    for chunk in chunks:
                        text, place = _known(chunk, keys)
                        bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                        lists.append(pa.ListArray.from_arrays(bounds, place.astype(np.int32)))
                yield {"toxic": batch.column(0)[part.rows], "weight": batch.column(1)[part.rows], "own": lists[0], "other": lists[1]}

        return look

    found = tables.map_batches(sample, make, "toxic boolean, weight double, own array<int>, other array<int>").toArrow()
    n = found.num_rows
    if not n:
        return Classifier(keys[:0], np.zeros(0), 0.0)
    toxic, weight = found["toxic"].to_numpy().astype(float), found["weight"].to_numpy()
    sides = []
    for side in ("own", "other"):
        lists = found[side].combine_chunks()
        sides.append(np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())) * len(keys) + lists.flatten().to_numpy())
    own, other = sides
    lost, new = np.setdiff1d(own, other), np.setdiff1d(other, own)
    both, size = np.concatenate([lost, new]), max(len(keys), 1)
    change = np.repeat([-1.0, 1.0], [len(lost), len(new)])
    weights, bias = _minimum(
        own // size, own % size, n, len(keys), toxic, weight, both // size, both % size, change, fairness, decay, steps
    )
    return Classifier(keys, weights, bias)


def score_texts(docs: DataFrame, model: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)``: how likely each text is toxic, 0 to 1. Null texts are empty; repeated rows are scored each."""

    def make():
        def score(batch: pa.RecordBatch):
            for chunk in textarrays.chunks(batch.column(1), _CHUNK):
                text, place = _known(chunk, model.features)
                z = np.bincount(text, model.weights[place], len(chunk.bounds) - 1) + model.bias
                yield {id_column: batch.column(0)[chunk.rows], "score": 1 / (1 + np.exp(-np.clip(z, -30, 30)))}

        return score

    id_type = docs.schema[id_column].dataType.simpleString()
    return tables.map_batches(docs.select(id_column, text_column), make, f"`{id_column}` {id_type}, score double")


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of the documents whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = tables.read(spark, data_dir, "documents")
    model = fit(docs, tables.read(spark, data_dir, "labels").where(~held_out()))
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
