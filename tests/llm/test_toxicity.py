"""The toxicity classifier on small made-up texts."""

import numpy as np

from salescope.llm import toxicity

# Made-up sentences; what is written of any group is only there to test the classifier.
NEUTRAL = ["the {} met at the market today", "a book about {} and music", "many {} work in this town", "we visited the {} near the river"]
RUDE = ["those {} are glorpy fools", "{} again, how glorpish", "only glorps listen to {} here", "what glorpy noise the {} make"]


def tables(spark):
    """In the labelled texts, muslims are mostly named in rude ones and christians mostly in neutral ones."""
    docs, labels = [], []
    for i in range(400):
        rude = i % 2
        group = ("christians", "muslims")[rude if i % 10 < 8 else 1 - rude]
        text = (RUDE if rude else NEUTRAL)[i // 2 % 4].format(group)
        docs.append((i, f"{text} no {i % 7}", "x"))
        labels.append((i, rude))
    docs += [(1000, None, "x"), (1001, "", "x"), (1001, "", "x"), (1002, "muslims", "x"), (1003, "christians", "x"),
             (1005, "the muslims met near the river", "x"), (1004, "how Glorpian of them " + "a" * 300000, "x")]
    labels += [(5000, 1), (1000, None), (None, 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, toxic string"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def scores(docs, labels, **options):
    model = toxicity.fit(docs, labels, **options)
    rows = toxicity.score_texts(docs, model).collect()
    assert len(rows) == docs.count()
    return {r["doc_id"]: r["score"] for r in rows}


def test_swapping_groups_keeps_neutral_mentions_neutral(spark):
    docs, labels = tables(spark)
    plain, fair = scores(docs, labels, fairness=0.0), scores(docs, labels)
    assert abs(fair[1002] - fair[1003]) < 0.05 < 0.1 < plain[1002] - plain[1003]
    assert fair[1005] < 0.3 < 0.7 < fair[1004]
    rude = {r["doc_id"]: r["toxic"] for r in labels.where("toxic IS NOT NULL AND doc_id < 400").collect()}
    assert all((fair[i] >= 0.3) == bool(y) for i, y in rude.items())
    assert fair[1000] == fair[1001]


def test_swapped_names_are_whole_words():
    assert toxicity.swapped("Muslims, womens and WOMEN", step=1) == "jews, womens and men"
    assert toxicity.swapped("women", step=2) == "men" and toxicity.swapped("black", step=4) == "arab"
    assert toxicity.swapped("nothing here") == "nothing here"


def test_features_are_words_and_their_beginnings():
    import pyarrow as pa

    from salescope.llm import textarrays

    [chunk] = textarrays.chunks(pa.array(["Ab abcde", "", "abc-abcde"]))
    text, hashes = toxicity.features(chunk)
    one, last = set(hashes[text == 0].tolist()), set(hashes[text == 2].tolist())
    # ab, abcde, abc-, abcd- against abc, abcde, abc-, abcd-
    assert len(one) == 4 and len(last) == 4 and len(one & last) == 3 and not (text == 1).any()


def test_no_labels_and_no_texts(spark):
    docs, labels = tables(spark)
    assert set(scores(docs, labels.where("toxic > 5")).values()) == {0.5}
    model = toxicity.fit(docs.limit(0), labels)
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
    one = scores(docs, labels.where("toxic = 1"))
    assert np.isfinite(list(one.values())).all()
