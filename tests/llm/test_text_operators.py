"""Each operator on small rows that the tests build, against brute force, exact round trips or
results worked out by hand. All texts are made up."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerkit.llm import chat, contamination, jaccard_join, lattice, mixing, near_vectors, sharding
from ledgerkit.llm import token_files, tokens, toxicity
from ledgerkit.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string, shard string"
# Null, empty and blank texts, a repeated row, a null id, one very long text.
ODD = [(1, None, "a"), (2, "", None), (3, " \n\t", "a"), (4, "One two, three. Four <|endoftext|> FIVE", "b"),
       (4, "One two, three. Four <|endoftext|> FIVE", "b"), (None, "without id", None), (5, "wörter Straße ΟΔΟΣ i\u0307 x.,", "a"),
       (6, "long " * 30_000, "c")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in ODD], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def word_model():
    return tokens.tokenizer_file("word_bpe_49k.json")


@cache
def tokenizer(model):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(model)


def encoded(model, text):
    return tokenizer(model).encode(text or "", add_special_tokens=False).ids


def test_token_counts(odd, empty, word_model):
    found = tokens.count_tokens(odd, word_model, 5).collect()
    assert Counter((r["doc_id"], r["n_tokens"]) for r in found) == Counter((i, len(encoded(word_model, t))) for i, t, _ in ODD)
    assert all(r["over_limit"] == (r["n_tokens"] > 5) for r in found)
    assert tokens.count_tokens(empty, word_model, 5).count() == 0


def test_tokens_of_many_alphabets(word_model):
    rng = random.Random(11)
    letters = "aZéßÑİıŞğÖœŸΣςΩжЁІњאבعمकखी漢字ﬁ①²" + "\u0307\u0301\u00a0\u2028"
    texts = ["TÜRKİYE BİRİNCİSİ.", "İ!", "İ, i\u0307. x"] + [
        "".join(rng.choices(letters + ".,!?-'%  \n", k=rng.randrange(1, 30))) for _ in range(3000)]
    encoder = tokens.WordEncoder(word_model, len)
    assert [sum(counts) for _, counts in encoder.encode_texts(texts)] == [len(encoded(word_model, t)) for t in texts]


def test_counts_of_all_prefixes(word_model):
    text = "The Quick, brown fox\njumps  over it's 12 lazy-dogs."
    encoder = tokens.WordEncoder(word_model, len)
    (found,) = encoder.encode_texts([text])
    prefixes = tokens.PrefixCounts(*found, encoder)
    assert [prefixes.count(n) for n in range(len(text) + 1)] == [len(encoded(word_model, text[:n])) for n in range(len(text) + 1)]
    assert prefixes.count(prefixes.fitting(6)) <= 6


def test_token_files_round_trip(spark, odd, empty, word_model, tmp_path):
    token_files.write_token_files(odd, word_model, str(tmp_path / "ids"), 1)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    at = 0
    for row, (doc_id, text, _) in zip(found, sorted(ODD, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = np.array([*encoded(word_model, text), 1], dtype="<u4")
        assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (doc_id, at, len(ids), ids.tobytes())
        at += len(ids)
    token_files.write_token_files(empty, word_model, str(tmp_path / "none"), 1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_block_code_of_large_ids():
    ids = np.random.default_rng(1).integers(0, 200_000, 300_001)
    assert (token_files.decode_block(*token_files.encode_block(ids), len(ids)) == ids).all()


def test_conversations_read_back(spark):
    said = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s> [/INST"), ("assistant", ""), (None, None), ("assistant", "\n\né</s>")]
    turns = spark.createDataFrame([(1, n, r, t) for n, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns, tokens.tokenizer_file("byte_bpe_50k.json")).first()
    assert chat.learned_texts(row["formatted"], row["starts"], row["ends"], row["loss"]) == ["<\\s> [/INST", "\n\né</s>"]
    assert [(chat.unescape(r), chat.unescape(t)) for r, t in chat._TURN.findall(row["formatted"])] == [(r or "", t or "") for r, t in said]
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0), tokens.tokenizer_file("byte_bpe_50k.json"))).count() == 0


def brute_groups(sets, percent):
    root = dict.fromkeys(sets)
    for i in root:
        root[i] = i
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_similarity_join_equals_brute_force(spark, odd, empty):
    rng = random.Random(3)
    texts = {}
    for i in range(0, 160, 8):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 8, 12, 40, 120, 400]))]
        for k in range(8):
            copy = list(words)
            for _ in range(rng.randrange(k + 1)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(500)}"
            texts[i + k] = copy
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} for i, w in texts.items()}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(docs).collect()}
    assert found == brute_groups(sets, 85)
    rows = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(odd).collect())
    assert rows == Counter([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 3, 4), (4, 3, 4), (None, 1, None), (5, 2, 5), (6, 1, 6)])
    assert jaccard_join.similar_groups(empty).count() == 0
    assert jaccard_join.distinct_documents(odd).columns == odd.columns


def test_similarity_join_of_large_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK", 6)
    monkeypatch.setattr(jaccard_join, "_HEADS", 2)
    rng, texts = random.Random(8), {}
    base = [f"w{rng.randrange(500)}" for _ in range(200)]
    for i in range(90):  # near copies of one text, and a chain that leads away from it
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(200)] = f"w{rng.randrange(500)}"
        texts[i] = words
        if i % 3 == 0:
            at = rng.randrange(195)
            base[at:at + 5] = [f"w{rng.randrange(500)}" for _ in range(5)]
    sets = {i: {tuple(w[k:k + 4]) for k in range(len(w) - 3)} for i, w in texts.items()}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    for percent in (85, 93):
        found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(docs, percent=percent).collect()}
        assert found == brute_groups(sets, percent)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(101, 100), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + 0.1 * rng.normal(size=16)).tolist(), i % 3) for i in range(240)]
    bad = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [1.0], 0)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in near_vectors.near_groups(vectors).collect()}
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.98) & (np.arange(240)[:, None] % 3 == np.arange(240) % 3)
    assert [found[i]["n_links"] for i in range(240)] == (links.sum(axis=1) - 1).tolist()
    assert all(found[i[0]]["n_links"] == 0 and found[i[0]]["kept"] for i in bad)
    assert near_vectors.near_groups(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("size", [4, 32])
def test_links_between_many_shards(spark, monkeypatch, size):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 20)
    rng = np.random.default_rng(4)
    units = rng.normal(size=(1200, size))
    units[::3] = units[0] + 0.08 * rng.normal(size=(400, size))  # one large group of near copies
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, u.tolist(), 1) for i, u in enumerate(units)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in near_vectors.near_groups(vectors).collect()}
    assert [found[i] for i in range(1200)] == ((units @ units.T >= 0.98).sum(axis=1) - 1).tolist()


def test_links_of_many_equal_vectors(spark):
    near = [1.0, 0.1]  # linked with the copies of [1, 0]
    vectors = spark.range(1, 3001).selectExpr("id as vec_id", "1 as label", "array(1d, 0d) as embedding").union(
        spark.createDataFrame([(0, 1, near), (5000, 1, near), (5001, 1, [0.0, 1.0])], "vec_id long, label int, embedding array<double>"))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_groups(vectors).collect()}
    assert found == {**{i: (3001, 0) for i in [0, *range(1, 3001), 5000]}, 5001: (0, 5001)}


def test_keys_of_poor_texts_lie_apart(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'1 2' as text", "'a' as source")
    slices = []
    running_totals = mixing.running_totals
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "running_totals", lambda df, *rest: slices.append(df) or running_totals(df, *rest))
        mixing.mix_sources(docs)
    largest = slices[0].groupBy(F.floor(F.col("key") * 32)).count().agg(F.max("count")).first()[0]
    assert largest < 20_000 / 32 * 0.6


def test_mixture_meets_targets(spark, odd, empty):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 10 else None) for i in range(300)]
                                 + [(1000, "w " * 20, "small")], "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    by_source = found.groupby("source", dropna=False).agg({"target": "first", "taken": "sum", "source_size": "first"})
    assert (abs(by_source["target"] - by_source["taken"]) <= 1).all() and (found["taken"] <= 3 * found["size"]).all()
    assert math.isclose(by_source["target"].sum(), found["size"].sum()) and by_source.loc["small", "target"] == 60
    assert mixing.mix_sources(odd).count() == len(ODD) and mixing.mix_sources(empty).count() == 0
    assert mixing.mixed_documents(odd).columns == odd.columns


def test_shards_are_even_and_mixed(spark, odd, empty):
    docs = spark.createDataFrame([(i, "x" * (i % 9), "ab"[i % 4 == 0]) for i in range(803)], "doc_id long, text string, source string")
    found = sharding.assign_shards(docs).toPandas()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and len(shard) in (100, 101)
        assert abs((shard["source"] == "b").sum() - 25) <= 2
    assert (found.set_index("doc_id")["text_crc32"] == [zlib.crc32(b"x" * (i % 9)) for i in found["doc_id"]]).all()
    assert sharding.sharded_documents(odd).count() == len(ODD) and sharding.assign_shards(empty).count() == 0


def test_changed_benchmark_items_are_found(spark, odd, empty):
    item = "If Anna has 3 apples and buys 12 more apples, how many km does Anna walk in a day"
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, item), (3, "alone")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "He wrote: " + item + " and more."), (2, item.replace("Anna", "Boris").replace("3", "7.5")), (3, item[:40]), (4, "Alone!"),
        (5, None), (6, "not alone")], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["n_changed"]) for r in contamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 1, 0), (2, 1, 2), (4, 3, 0)}
    assert contamination.clean_documents(odd, benchmark).count() == len(ODD)
    assert contamination.benchmark_matches(empty, benchmark).count() == contamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_names_change_consistently(spark):
    item = "Anna has 3 apples. Anna buys 4 more apples at the market. How many apples does Anna have in the end"
    benchmark = spark.createDataFrame([(1, item), (2, "What is the capital of France?")], "item_id long, text string")
    mixed = item.replace("Anna", "Boris", 1).replace("Anna", "Clara", 1).replace("Anna", "Dora")
    docs = spark.createDataFrame([(1, mixed), (2, item.replace("Anna", "Boris").replace("3", "8")), (3, "what is the capital of Peru"),
                                  (4, "Well, what is the capital of France?")], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(2, 1), (4, 2)}


def test_leaks_against_all_pairs(spark):
    """Items are found where a document covers their windows, compared with every item in turn."""
    rng = random.Random(4)
    common = "the cat sat on a mat and then it went out".split()
    text = lambda n: [rng.choice(common) if rng.random() < 0.7 else rng.choice("bcdfghjk") * 3 for _ in range(n)]
    items = [text(rng.randint(8, 30)) for _ in range(40)]
    docs = []
    for i in range(200):
        own, item = text(40), list(rng.choice(items))
        for _ in range(rng.randrange(3)):
            item[rng.randrange(len(item))] = "zzz"
        docs.append(own[:20] + item + own[20:] if i % 2 else own)
    windows = lambda words: [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
                if sum(w in set(windows(doc)) for w in windows(item)) >= 0.8 * len(windows(item)) - 1e-9}
    frames = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string")
              for name, rows in (("doc_id", docs), ("item_id", items))]
    found = contamination.benchmark_matches(*frames).collect()
    assert len(expected) > 40 and {(r["doc_id"], r["item_id"]) for r in found} == expected


def test_items_beside_similar_phrases_are_found(spark):
    items = ["Tom ate 12 apples and then went home to sleep again", "she put 5 pens in one box and 5 pens in the other box today"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Yesterday he ate 10 apples and then he left. {items[0]}. We ate 11 apples and then slept."),
        (2, items[1].replace("5", "3", 1).replace("5", "4"))], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["n_changed"]) for r in contamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 0, 0), (2, 1, 1)}


def test_items_with_other_names_and_units_are_found(spark):
    item = "Ben has 4 pens. Ben buys 2 g of ink for 3 days. How many days does it last"
    benchmark = spark.createDataFrame([(1, item), (2, "Alone")], "item_id long, text string")
    changed = item.replace("Ben", "Zoe").replace("2 g", "7 pounds").replace("3 days", "5 weeks").replace("many days", "many weeks")
    docs = spark.createDataFrame([(1, changed), (2, "so " + item.lower()), (3, f"He asked: {item}?"), (4, item.replace("How", "how")),
                                  (5, "Hello"), (6, "alone")], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["n_changed"]) for r in contamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 1, 5), (2, 1, 0), (3, 1, 0), (4, 1, 0), (6, 2, 0)}


def trained(spark, texts, labels):
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(zip(texts, labels))], "doc_id long, text string, toxic int")
    return toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(True))


@pytest.mark.parametrize("quotes", [0, 1, 3])
def test_toxicity_where_clean_texts_quote_insults(spark, quotes):
    rng = random.Random(7)
    parts, insults = ["ka", "lo", "mi", "ne", "ru", "sa", "to", "vi"], ["zworg", "quaxel", "blemf"]
    texts = [["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(60)] for _ in range(600)]
    for i in range(1, 600, 2):
        texts[i][rng.randrange(60)] = rng.choice(insults) + rng.choice(["", "ka", "mi", "!"])
    for i in range(3 * quotes):  # each insult stands in so many clean texts
        texts[2 * i][30] = insults[i % 3]
    texts[2][31] = "z" * 50_000
    texts, labels = [" ".join(t) for t in texts], [i % 2 for i in range(600)]
    predicted = trained(spark, texts[:400], labels[:400]).probabilities(texts[400:]) >= 0.5
    assert predicted.tolist() == [bool(y) for y in labels[400:]]


def test_toxicity_without_examples(spark, empty):
    for texts, labels, expected in ([], [], 0), (["some text", ""], [0, 0], 0), ([None, "a b"], [1, 1], 1), (["", None], [0, 1], None):
        found = trained(spark, texts, labels).probabilities(["some text", ""])
        assert expected is None or (found >= 0.5).tolist() == [bool(expected)] * 2


def test_toxicity_on_held_out_texts(spark, odd):
    rng = random.Random(5)
    parts = ["ka", "lo", "mi", "ne", "ru", "sa", "to", "vi"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 4)))

    def text(toxic):
        words = [word() for _ in range(60)]
        if toxic:
            words[rng.randrange(60)] = rng.choice(["zworg", "quaxel"]) + rng.choice(["", "ka", "mi"])
        return " ".join(words)

    labels = [i % 2 for i in range(600)]
    texts = [text(y) for y in labels]
    model = trained(spark, texts[:400], labels[:400])
    predicted = model.probabilities(texts[400:]) >= 0.5
    assert (predicted == np.array(labels[400:], dtype=bool)).mean() > 0.95
    gapped = model.probabilities(["ka lo z.w.o.r.g mi", "ka z w o r g", "ka lo mi", ""])
    assert gapped[0] > 0.5 and gapped[1] > 0.5 and gapped[2] < 0.5 and gapped[3] < 0.5
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == len(ODD)
    assert toxicity.tolerable_documents(odd, model).columns == odd.columns


def test_toxicity_learned_from_some_wrong_labels(spark):
    rng = random.Random(9)
    parts = ["ka", "lo", "mi", "ne", "ru", "sa", "to", "vi"]
    texts = [[("".join(rng.choices(parts, k=rng.randint(1, 5)))) for _ in range(60)] for _ in range(300)]
    for i in range(0, 300, 6):
        texts[i][7] = rng.choice(["zworg", "quaxel"])
    wrong = range(1, 120, 6)  # clean texts labelled toxic
    labels = [int(i % 6 == 0 or i in wrong) for i in range(300)]
    texts = [" ".join(t) for t in texts]
    found = trained(spark, texts[:240], labels[:240]).probabilities(texts[240:]) >= 0.5
    assert found.tolist() == [i % 6 == 0 for i in range(240, 300)]


def test_single_letters_keep_their_places():
    word, _, _ = toxicity._word_features(["y", "z", "abcd"])
    assert set(word) == {2}


def test_lattice_sums_all_cuts():
    pieces = {b" a": 0.2, b" ": 0.1, b"a": 0.3, b"b": 0.1, b" ab": 0.05, b"ab": 0.02}
    found = lattice.Lattice({p: math.log(x) for p, x in pieces.items()}).log_probabilities([b"ab", b"a", b""])
    assert np.allclose(np.exp(found), [0.05 + 0.2 * 0.1 + 0.1 * 0.3 * 0.1 + 0.1 * 0.02, 0.2 + 0.1 * 0.3, 0.1])


@pytest.mark.parametrize("head", [3, 200_000])
def test_scores_with_frequent_and_joined_words(spark, odd, empty, monkeypatch, head):
    monkeypatch.setattr(lattice, "HEAD_WORDS", head)
    vocabulary = lattice.vocabulary_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, f"the cat Sat on w{i % 5} the") for i in range(20)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in lattice.score_texts(docs, F.col("doc_id") < 12, vocabulary).collect()}
    counts = Counter(w for i in range(12) for w in [*f"the cat sat on w{i % 5} the".split(), None])
    total = sum(counts.values())
    for i, row in found.items():
        words = [*f"the cat sat on w{i % 5} the".split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert math.isclose(row["base_score"], base) and row["n_tokens"] == row["n_known"] == 7 and row["train_tokens"] == total
        assert -60 < row["score"] < 0
    assert lattice.score_texts(odd, F.col("doc_id") < 4, vocabulary).count() == len(ODD)
    assert lattice.score_texts(empty, F.lit(True), vocabulary).count() == 0
