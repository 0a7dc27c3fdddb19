"""The context model against a plain version that looks at one word at a time."""

import collections
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm import language_model, textarrays, word_pairs

# Made-up sentences, with empty, repeated and very short texts among them.
LINES = ["the cat sat on the mat", "the dog sat on the cat", "a dog ran", "", None, "the", "the cat sat on the mat"]
NEW = ["the cat ran on a mat", "unseen words sat", None]


def documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(LINES * 5 + NEW)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string"), len(LINES) * 5


def words(text):
    return [*re.findall(r"[^ \t-\r]+", (text or "").lower()), None]


def class_of(word):
    if word is None:
        return 0
    chunk = next(textarrays.chunks(pa.array([word])))
    return int(language_model.tokens(chunk).classes[0])


def test_score_equals_a_plain_softmax_with_word_pairs(spark):
    docs, learned = documents(spark)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") < learned).collect()}
    texts = [words(t) for t in LINES * 5]
    seen = collections.Counter(w for ws in texts for w in ws)
    classes = {w: class_of(w) for ws in texts + [words(t) for t in NEW] for w in ws}
    mass = np.full(language_model.CLASSES, 0.5)
    for w, n in seen.items():
        mass[classes[w]] += n + 0.5
    bias = np.log(mass / mass.sum()).astype(np.float32)
    weights = language_model.train_contexts(docs.where(F.col("doc_id") < learned), bias)
    pairs, followed = collections.Counter(), collections.Counter()
    for ws in texts:
        for before, w in zip(["<begin>", *ws], ws):
            pairs[before, w] += 1
            followed[before, classes[w]] += 1
    for i, text in enumerate(LINES * 5 + NEW):
        ws, expected = words(text), 0.0
        chunk = next(textarrays.chunks(pa.array([text], pa.string())))
        context = language_model.contexts(language_model.tokens(chunk))
        for k, (before, w) in enumerate(zip(["<begin>", *ws], ws)):
            x = bias + sum(weights[f][context[f][k]] for f in range(language_model.FEATURES))
            share = (seen[w] + 0.5) / mass[classes[w]]
            m, n = followed[before, classes[w]], pairs[before, w]
            in_class = (n + word_pairs.PRIOR * share) / (m + word_pairs.PRIOR)
            expected += math.log10(np.exp(x[classes[w]]) / np.exp(x).sum()) + math.log10(in_class)
        assert got[i]["score"] == pytest.approx(expected, abs=0.01 * len(ws))


def test_few_frequent_words_and_no_training_rows(spark):
    docs, learned = documents(spark)
    few = language_model.score_texts(docs, F.col("doc_id") < learned, frequent_words=3).collect()
    assert len(few) == docs.count() and all(r["score"] < 0 for r in few)
    none = language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(none) == docs.count() and all(r["train_tokens"] == 0 and math.isfinite(r["score"]) for r in none)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_more_steps_bring_expected_counts_closer_to_those_observed(spark):
    docs, _ = documents(spark)
    bias = np.full(language_model.CLASSES, -math.log(language_model.CLASSES), np.float32)
    apart = []
    for least_gain in (1e9, 0.001):
        weights = language_model.train_contexts(docs, bias, least_gain=least_gain)
        sums = language_model._sums(docs, bias, spark.sparkContext.broadcast(weights), "text")
        apart.append(np.abs(sums[:, :, 0] - sums[:, :, 1]).sum())
    assert apart[1] < apart[0]


def test_parts_answer_for_many_texts_at_once():
    texts, parts = 40, 8
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 40, texts * 50, np.uint64)
    rows = np.repeat(np.arange(texts), 50)
    part = rng.integers(0, parts, len(keys))
    sent = word_pairs._grouped([part], [keys], [rows])
    answers = list(word_pairs._answers([sent]))
    assert sum(a.num_rows for a in answers) == parts
    summed = pa.Table.from_batches(word_pairs._summed(answers))
    assert summed["row"].to_pylist() == list(range(texts)) and set(summed["pairs"].to_pylist()) == {0.0}


def test_pairs_of_many_small_groups_and_parts_sum_to_the_same_scores(spark, monkeypatch):
    docs, learned = documents(spark)
    score = lambda: {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") < learned).collect()}
    whole = score()
    monkeypatch.setattr(word_pairs, "_GROUP_WORDS", 1)
    monkeypatch.setattr(word_pairs, "_PART_WORDS", 20)
    assert score() == pytest.approx(whole, abs=0.01)
