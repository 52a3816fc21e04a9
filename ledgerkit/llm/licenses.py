"""Search for licence texts: phrases that name a licence, and passages that repeat its wording.

Wordings are found by a set-similarity join: a passage matches a template when it contains 90% of
the template's distinct words. All words of the templates are put in one order, by how often they
occur in the whole corpus, rarest first. A passage that contains enough of a template must hold one
of its first few words in that order (prefix filter), and must have enough words in all (length
filter) and enough of them from that word on (positional filter). Only what passes is counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.words import text_chunks, word_hashes

# Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wordings of common licence notices and grants, as their publishers give them.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]

# Bytes that aren't part of a word: all of ASCII but letters and digits.
_BREAKS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def hashed_words(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of a few megabytes of texts at a time, and where each text's begin. A word
    is a run of ASCII letters and digits and any characters beyond ASCII, with A-Z lower-cased."""
    for chunk in text_chunks([t.encode("utf-8", "replace").translate(_BREAKS) for t in texts]):
        yield word_hashes(chunk)


def _words(text: str) -> np.ndarray:
    return next(hashed_words([text]))[0]


def word_places(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of the given words (sorted hashes) occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, dtype=np.int64)
        for batch in batches:
            for found, _ in hashed_words(batch["text"].to_pylist()):
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                total += np.bincount(np.where(words[at] == found, at, len(words)), minlength=len(words) + 1)
        yield pa.record_batch([pa.array(range(len(words)), pa.int32()), pa.array(total[:-1])], names=["word", "places"])

    texts = docs.where("text is not null").select("text")
    counts = np.zeros(len(words), dtype=np.int64)
    for row in texts.mapInArrow(count, "word int, places long").groupBy("word").agg(F.sum("places").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts


class TemplateIndex:
    """Templates as sets of word ranks, indexed by the words that a matching passage can't lack."""

    def __init__(self, templates: Sequence[tuple[str, str]], share: float):
        self.labels = [label for label, _ in templates]
        self.hashes = [_words(text) for _, text in templates]
        self.share = share
        self.words = np.unique(np.concatenate(self.hashes))

    def rank(self, places: np.ndarray) -> None:
        """Order all words from rare to frequent and index the start of each template."""
        self.rank_of = np.empty(len(self.words) + 1, dtype=np.int64)
        self.rank_of[np.lexsort((self.words, places))] = np.arange(len(self.words))
        self.rank_of[-1] = -1
        self.sets = [np.unique(self.rank_of[np.searchsorted(self.words, h)]) for h in self.hashes]
        self.needed = [ceil(self.share * len(s) - 1e-9) for s in self.sets]
        # Passages of twice the next power of two, half of each shared with the next one, hold any
        # run of words as long as the template.
        self.reach = [1 << (len(h) - 1).bit_length() for h in self.hashes]
        self.starts: dict[int, list[tuple[int, int]]] = {}
        for t, (ranks, needed) in enumerate(zip(self.sets, self.needed)):
            for i in range(len(ranks) - needed + 1):
                self.starts.setdefault(int(ranks[i]), []).append((t, i))
        self.first = np.zeros(len(self.words) + 1, dtype=bool)  # the last one stands for other words
        self.first[list(self.starts)] = True

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each word, -1 for words that no template has."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return self.rank_of[np.where(self.words[at] == hashes, at, -1)]

    def matches(self, ranks: np.ndarray) -> list[tuple[int, int, float]]:
        """Passages of one text that contain enough of a template: template, first word, share. Where
        one template has all words of another and more, and both match, the fuller one counts."""
        found, seen = [], set()
        for at in np.flatnonzero(self.first[ranks]).tolist():
            for t, i in self.starts[int(ranks[at])]:
                reach, own, needed = self.reach[t], self.sets[t], self.needed[t]
                for block in (at // reach - 1, at // reach):
                    if block < 0 or (t, block) in seen:
                        continue
                    passage = ranks[block * reach:(block + 2) * reach]
                    if len(passage) < needed or len(own) - i < needed:
                        continue
                    passage = np.unique(passage[passage >= 0])
                    place = int(np.searchsorted(passage, ranks[at]))
                    common = int(np.isin(own[:i], passage[:place]).sum()) if i and place else 0
                    if common + min(len(own) - i, len(passage) - place) < needed:
                        continue
                    seen.add((t, block))
                    common = int(np.isin(own, passage, assume_unique=True).sum())
                    if common >= needed:
                        found.append((t, block * reach, common / len(own)))
        return [(t, at, part) for t, at, part in found if not any(
            at < other + 2 * self.reach[u] and other < at + 2 * self.reach[t]
            and len(self.sets[u]) > len(self.sets[t]) and np.isin(self.sets[t], self.sets[u]).all() for u, other, _ in found)]


def license_matches(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                    phrases: Mapping[str, str] = PHRASES, share: float = 0.9) -> DataFrame:
    """Licences that each whole text names or repeats the wording of.

    Returns ``doc_id, n_words``, the ``phrases`` found (label and first word, in order) and the
    ``passages`` found (label, first word and ``share`` of the template's words that they contain).
    Words are counted from 0. A passage is reported once for each template that it matches;
    neighbouring passages overlap, so one notice can be in two.

    Null texts count as empty; repeated rows stay apart and other columns are ignored. Words are
    counted over all texts first, which reads the table twice. Only the counts of words that occur
    in templates reach the driver.
    """
    index = TemplateIndex(templates, share)
    index.rank(word_places(docs, index.words))
    named = [(_words(phrase), label) for phrase, label in phrases.items()]
    phrase_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    passage_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, passages = [], [], []
            for words, bounds in hashed_words(batch["text"].to_pylist()):
                places = []
                for phrase, label in named:
                    same = np.ones(max(len(words) - len(phrase) + 1, 0), dtype=bool)
                    for i, word in enumerate(phrase):
                        same &= words[i:i + len(same)] == word
                    places += [(at, at + len(phrase), label) for at in np.flatnonzero(same).tolist()]
                places.sort()
                ranks = index.ranks(words)
                own = np.searchsorted(bounds, [p[0] for p in places], side="right") - 1
                by_text: dict[int, list] = {}
                for (at, end, label), text in zip(places, own.tolist()):
                    if end <= bounds[text + 1]:  # not across the edge of two texts
                        by_text.setdefault(text, []).append({"label": label, "word": at - int(bounds[text])})
                for text, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
                    counts.append(int(hi - lo))
                    names.append(by_text.get(text, []))
                    passages.append([{"label": index.labels[t], "word": at, "share": part}
                                     for t, at, part in index.matches(ranks[lo:hi])])
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(names, phrase_type),
                                   pa.array(passages, passage_type)], names=["doc_id", "n_words", "phrases", "passages"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        search, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, phrases array<struct<label: string, word: long>>, "
                "passages array<struct<label: string, word: long, share: double>>")


def license_labels(matches: DataFrame) -> DataFrame:
    """One line for each document: ``n_base`` phrases from ``first_word`` to ``last_word`` (null if
    none), their labels, all ``labels`` (sorted, joined by commas) and a ``score``: the largest share of
    a template or phrase that the text contains, 0 if it contains none."""
    named, all_labels = F.col("phrases.label"), F.concat("phrases.label", "passages.label")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return matches.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(named).alias("base_labels"), joined(all_labels).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("passages.share"), F.lit(0.0))).alias("score"))
