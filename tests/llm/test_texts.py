"""Text operators against plain versions, on small made-up rows with odd ones among them."""

import collections
import math
import os
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salescope.llm import credentials, language_model, languages, licences, near_copies, packing, personal_data, transducer

# All names, numbers and credentials here are made up for the tests.
PRIVATE = [
    (1, "Mail anna.b@mail.example.com or call +1 (743) 555-3824.\nFrom 10.0.0.300 and 10.1.2.3"),
    (2, None),
    (3, ""),
    (4, "é 4111 1111 1111 1111, then 4111111111111112 and (743) 555-3824 é"),
    (5, "1" * 5000 + " @ " + "a" * 5000 + "@b"),
    (5, "1" * 5000 + " @ " + "a" * 5000 + "@b"),
]
SECRETS = [
    (1, "é Password = 'abcdefgh1' and token: short, AKIA" + "Z" * 12),
    (2, None),
    (3, "0123456789abcdef" * 2 + " deadbeef"),
    (4, "secret" + " " * 3000 + "and nothing"),
    (5, "ghp_" + "xY1" * 13),
]


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def texts(spark, rows):
    """A table with further columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n int, node string"
    )


def test_personal_data_keeps_patterns_and_adds_phone_without_country_code(spark):
    model = personal_data.train(personal_data.labelled_examples(spark))
    found = rows_of(personal_data.find_personal_data(texts(spark, PRIVATE), model))
    kinds = {i: collections.Counter(s["kind"] for s in r["base"]) for i, r in found.items()}
    assert kinds[1] == {"email": 1, "ip": 1, "phone": 1} and kinds[4] == {"card": 1}
    assert not found[2]["spans"] and not found[3]["spans"] and not found[5]["base"]
    text = dict(PRIVATE)[4]
    assert "(743) 555-3824" in [text[s["start"] : s["end"]] for s in found[4]["spans"]]


def test_secrets_equal_a_full_scan_with_every_rule(spark):
    found = rows_of(credentials.find_secrets(texts(spark, SECRETS)))
    for i, text in SECRETS:
        want = {
            (r.kind, *m.span())
            for r in credentials.BASE_RULES
            for m in r.compiled().finditer(text or "")
            if len(m[r.group]) >= r.least
        }
        assert {tuple(s) for s in found[i]["base"]} == want
    assert [s["kind"] for s in found[5]["spans"]] == ["repository_token"]
    masked = rows_of(credentials.mask_secrets(texts(spark, SECRETS)))
    assert "abcdefgh1" not in masked[1]["text"] and masked[2]["text"] is None and masked[4]["text"] == SECRETS[3][1]


def test_trigram_query_of_an_expression():
    assert credentials.trigram_query("ab(cd|ef)g") == {frozenset(["abc", "bcd", "cdg"]), frozenset(["abe", "bef", "efg"])}
    assert credentials.trigram_query("[0-9a-f]+") == {frozenset()}


def test_licence_phrases_and_expressions(spark):
    rows = [
        (1, "Under the MIT-License, mit license; GNU General Public License"),
        (2, "// SPDX-License-Identifier: (MIT OR GPL-2.0) AND Apache-2.0\nrest"),
        (3, None),
        (4, "mité license"),
    ]
    found = rows_of(licences.find_licences(texts(spark, rows)))
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (3, 2, 6)
    assert (found[1]["base_labels"], found[1]["score"]) == ("gpl,mit", 0.5)
    assert (found[2]["labels"], found[2]["score"]) == ("apache-2.0,gpl-2.0,mit", 1.0)
    assert (found[3]["n_words"], found[3]["first_word"], found[4]["n_base"]) == (0, None, 0)
    assert licences.parse_expression("GPL-2.0 WITH Classpath-exception-2.0 and MIT")[1] == licences.WITH_EXCEPTION
    assert licences.parse_expression("(MIT or") is None


def test_base_language_score_is_exact_and_context_helps(spark):
    line = "the cat sat on the mat and the dog sat on the rug "
    rows = [(i, line * (1 + i % 3)) for i in range(60)] + [(60, None), (61, "New words here")]
    docs = texts(spark, rows)
    got = rows_of(language_model.score_texts(docs, ~language_model.held_out(), frequent_words=4))
    words = {i: [*re.findall(r"[^ \t-\r]+", (t or "").lower()), None] for i, t in rows}
    seen = collections.Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    total, size = seen.total(), len(seen)
    for i, ws in words.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (size + 1))) for w in ws)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(ws), sum(w in seen for w in ws))
    held = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5 == 1]
    assert sum(got[i]["score"] for i in held) > sum(got[i]["base_score"] for i in held)


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = languages.languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.97
    assert sum(r["rejected"] for r in got) <= 0.01 * len(got)
    model = languages.fit(docs)
    odd = rows_of(languages.identify(texts(spark, [(1, None), (2, "12 34 !"), (3, "语言 模型 训练 数据")]), model))
    assert odd[1]["lang_pred"] == odd[2]["lang_pred"] == "und" and all(r["rejected"] for r in odd.values())


def test_long_texts_in_unseen_scripts_are_rejected_and_short_known_ones_stay(spark):
    draw = np.random.default_rng(7)

    # Random letters, made up for the test: the labelled texts have most trigrams of their alphabet.
    def text(letters, length):
        return "".join(draw.choice(list(letters + " " * (len(letters) // 6)), length))

    latin, cyrillic, han = "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "".join(map(chr, range(0x4E00, 0x9FA0)))
    labelled = spark.createDataFrame([(i, text(latin, 4000), "xx") for i in range(300)], "doc_id long, text string, lang string")
    model = languages.fit(labelled)
    rows = [(0, text(cyrillic, 100_000)), (1, text(han, 100_000)), *((i, text(latin, 40)) for i in range(2, 50))]
    got = rows_of(languages.identify(texts(spark, rows), model))
    assert {i for i, r in got.items() if r["rejected"]} == {0, 1}


def test_texts_without_a_letter_have_no_language(spark, sf001):
    model = languages.fit(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    signs = [chr(c) for c in (*range(0xA1, 0xAA), *range(0xAB, 0xB5), *range(0x2010, 0x2028), *range(0x2500, 0x2580))]
    rows = [(i, f"{sign} {sign}{sign}") for i, sign in enumerate(signs)] + [(-1, "— • € 😀 " * 50)]
    got = languages.identify(texts(spark, rows), model).collect()
    assert {(r["lang_pred"], r["score"], r["rejected"]) for r in got} == {("und", 0.0, True)}


def test_packed_ids_equal_the_tokenizer_and_leave_no_gap(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [
        (1, "Éa it's re-run… 3.5% A×B <|endoftext|> don't. New line\nThe end! " * 30), (2, None), (3, ""),
        (4, "word " * 700), (5, "x" * 900), (4, "word " * 700),
    ]
    pieces = packing.pack(texts(spark, rows).coalesce(1), path, length=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: (p["sequence_id"], p["offset"]))
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for p in own for x in p["ids"]] == want * (2 if i == 4 else 1)
    filled = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert max(filled.values()) <= 256


def test_best_cuts_cost_no_more_than_any_other():
    draw = np.random.default_rng(3)
    for _ in range(30):
        places = np.append(0, np.cumsum(draw.integers(1, 9, 12)))
        price = draw.integers(0, 5, 13)
        best = [0] + [1 << 30] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + 12 - (places[j] - places[i]) + price[j] for i in range(j) if places[j] - places[i] <= 12)
        cuts = packing.best_cuts(places, price, 12)
        assert sum(12 - (places[b] - places[a]) + price[b] for a, b in zip(cuts, cuts[1:])) == best[12]


def test_encoding_equals_sentencepiece_and_decodes_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(1, "  Hello   world\n\n x 语言 ﬁ\tthere's "), (2, None), (3, ""), (4, "ab" * 3000), (5, "naïve façade — 3,14")]
    # Made-up mixtures of white space, signs and rare characters.
    draw, marks = np.random.default_rng(5), ["  ", " ", "a", "the", "\t", "\n", "...", "é", "漢", "😀", "0", "\u00a0", "ing", "--"]
    rows += [(100 + i, "".join(draw.choice(marks, draw.integers(1, 30)))) for i in range(300)]
    compiled = transducer.compile_transducer(path)
    encoded = transducer.encode_texts(texts(spark, rows), compiled, decode=True)
    both = rows_of(encoded)
    got = rows_of(transducer.decode_texts(encoded, compiled))
    assert got == both
    model = SentencePieceProcessor(model_file=path)
    for i, text in rows:
        assert got[i]["ids"] == model.encode(text or "") and got[i]["decoded"] == (text or "")


def test_common_counts_and_links_equal_set_operations():
    draw = np.random.default_rng(8)
    sets = [np.unique(draw.integers(0, 30, draw.integers(0, 40))) for _ in range(25)]
    common = near_copies.common_counts(sets)
    assert common.tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    components = [i // 2 for i in range(25)]
    links = near_copies._linked(range(25), components, sets, 50)
    wanted = [
        (a, b) for a in range(25) for b in range(25) if 2 * common[a, b] >= len(np.union1d(sets[a], sets[b])) > 0
    ]
    assert set(links) <= set(wanted)

    def joined(edges):
        group = list(components)
        for a, b in edges:
            group = [group[a] if g == group[b] else g for g in group]
        return [group.index(g) for g in group]

    assert joined(links) == joined(wanted)


def test_sketches_never_overstate_how_much_two_sets_differ():
    draw = np.random.default_rng(9)
    pool = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.unique(draw.choice(pool[: 2 * n], n)) for n in draw.integers(1, 1500, 60)]
    sets += [np.delete(sets[0], slice(0, len(sets[0]) // 20)), sets[0]]
    least = near_copies.least_differences([near_copies.sketch(s) for s in sets])
    true = np.array([[len(np.setxor1d(a, b)) for b in sets] for a in sets])
    assert (least <= true).all() and (least == least.T).all() and least[0, -1] == 0
    alike = (true > 0) & (true * 10 < np.add.outer(*[[len(s) for s in sets]] * 2))
    assert (least[alike] * 10 >= true[alike] * 7).all() and alike.any()


def test_texts_that_share_much_but_are_not_near_copies_are_not_sent(spark, monkeypatch):
    sent, write = {}, near_copies.materialize

    def counted(df, label):
        out = write(df, label)
        sent[label] = out.count()
        return out

    monkeypatch.setattr(near_copies, "materialize", counted)
    shared = " ".join(f"s{i}" for i in range(200))
    rows = [(i, shared + "".join(f" t{i}x{k}" for k in range(100))) for i in range(6)]
    groups = near_copies.near_copies(texts(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {i: i for i in range(6)}
    assert sent["likely"] == 0


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [512, 3])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "_BLOCK_TEXTS", block)
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    base = [[str(x) for x in draw.choice(words, n)] for n in (8, 30, 70, 130, 300)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One  two"), (4, "two one")]
    for copy in range(30):
        for text in base:
            changed = list(text)
            for at in draw.integers(0, len(text), draw.integers(0, 1 + len(text) // 25)):
                changed[at] = str(draw.choice(words))
            rows.append((len(rows), " ".join(changed)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(texts(spark, rows)).collect()}
    assert got == brute_groups(rows)
    empty = near_copies.near_copies(texts(spark, rows).limit(0))
    assert empty.count() == 0


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(5, one), (5, one), (None, one), (5, two), (None, three), (None, None), (7, None), (7, ""), (4, two + " more")]
    kept = near_copies.drop_near_copies(texts(spark, rows))
    assert kept.columns == texts(spark, rows).columns
    got = collections.Counter((r["doc_id"], r["text"]) for r in kept.collect())
    assert got == collections.Counter([(5, one), (4, two + " more"), (None, three), (None, None), (7, None), (7, "")])
