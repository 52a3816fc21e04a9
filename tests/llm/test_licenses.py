"""Licence search against plain loops over words. All texts are made up; the notices are real wordings."""

import random
import re

from ledgerkit.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def phrase_places(text):
    own = words(text)
    return sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split())


def best_share(text, template):
    """The largest share of the template's words in any run of words as long as the template."""
    own, wanted = words(text), words(template)
    runs = [set(own[i:i + len(wanted)]) for i in range(max(len(own) - len(wanted), 0) + 1)]
    return max(len(run & set(wanted)) for run in runs) / len(set(wanted))


def test_phrases_and_words(spark):
    texts = [None, "", " \n", "MIT-License, mit\nLICENSE", "GNU General Public\xa0License general  public license", "mit", "License MIT",
             "Ärger mit license. " * 3, "mit license " * 20_000]
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)] + [(3, texts[3], "x", -1), (None, "apache license", "x", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string, n_words long")
    found = licenses.license_labels(licenses.license_matches(docs)).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    for doc_id, text, _, _ in rows:
        places, row = phrase_places(text), by_id[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words(text)), len(places))
        assert (row["first_word"], row["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1
    assert licenses.license_matches(docs.limit(0)).count() == 0


def test_every_passage_is_found(spark):
    draw = random.Random(3)
    common = ["the", "of", "and", "under", "license", "software", "with", "work", "tree", "house", "to", "this"]
    rows = []
    for i in range(300):
        label, template = draw.choice(licenses.TEMPLATES)
        notice = template.split()
        for _ in range(draw.randrange(4)):
            notice[draw.randrange(len(notice))] = draw.choice(common)
        around = [[draw.choice(common) for _ in range(draw.randrange(60))] for _ in range(2)]
        rows.append((i, " ".join(around[0] + notice + around[1])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.license_matches(docs).collect()}
    hits = 0
    for doc_id, text in rows:
        labels = {p["label"] for p in found[doc_id]["passages"]}
        for label, template in licenses.TEMPLATES:
            if best_share(text, template) >= 0.9 and not any(
                    set(words(template)) < set(words(other)) and best_share(text, other) >= 0.5 for _, other in licenses.TEMPLATES):
                hits += 1
                assert label in labels, (template, text)
        assert all(p["share"] >= 0.9 for p in found[doc_id]["passages"])
    assert hits > 100


def test_fuller_notice_counts(spark):
    docs = spark.createDataFrame([(1, "Some text. Licensed under CC BY-NC 4.0."), (2, "Licensed under CC BY 4.0"),
                                  (3, "The work was licensed to them under protest.")], "doc_id long, text string")
    labels = {r["doc_id"]: r["labels"] for r in licenses.license_labels(licenses.license_matches(docs)).collect()}
    assert labels == {1: "cc-by-nc", 2: "cc-by", 3: ""}
