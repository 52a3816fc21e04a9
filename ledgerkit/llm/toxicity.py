"""Toxicity of texts by a support vector machine on character subsequences of words.

Two words are alike in so far as they share subsequences of three letters, each weighted down
by the letters it spans (up to six, so up to three may be inserted in between). The
machine is trained on that string kernel through landmark words (Nyström features). Because
the kernel is a product of subsequence weights, the trained machine comes down to one weight
for each subsequence, and whole texts are scored in a few numpy passes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.words import text_chunks
from ledgerkit.session import checkpoint_root

_DECAY = 0.7
_GAPS = [(near, far) for far in range(2, 6) for near in range(1, far)]
_FEATURES = 1 << 18
# Texts scored in one pass: numpy takes some hundred bytes for each character.
_CHUNK_CHARS = 500_000


def _letter_codes() -> np.ndarray:
    """Code of each character below 0x3000: 0 for white space, 1 to 63 for letters (a to z have
    their own), -1 for characters that are dropped."""
    codes = np.full(0x3001, -1, dtype=np.int32)
    for c in range(0x3001):
        if chr(c).isspace():
            codes[c] = 0
        elif chr(c).isalpha():
            codes[c] = c - 96 if 97 <= c <= 122 else 27 + c % 37
    return codes


_CODES = _letter_codes()


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of many texts without white space, the word that each letter is in, and the
    number of letters up to the end of each text. Letters set apart one by one form a word."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer("\n\n".join([*lowered, ""]).encode("utf-32-le", "replace"), dtype="<u4")
    codes = np.where(points < 0x3000, _CODES[np.minimum(points, 0x3000)], 27 + points % 37).astype(np.int32)
    ends = np.cumsum([len(t) + 2 for t in lowered])
    kept = codes >= 0
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    codes = codes[kept]
    blank = np.concatenate([[True, True], codes == 0, [True, True]])
    lone = blank[2:-2] & ~blank[1:-3] & ~blank[3:-1] & blank[:-4] & blank[4:]
    word = np.cumsum((codes == 0) & ~lone)
    solid = codes > 0
    return codes[solid], word[solid], np.concatenate([[0], np.cumsum(solid)])[ends]


def subsequences(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: where a subsequence within one word starts, which it is, its weight."""
    for near, far in _GAPS:
        if len(codes) > far:
            at = np.flatnonzero(word[:-far] == word[far:])
            yield at, codes[at] << 12 | codes[at + near] << 6 | codes[at + far], _DECAY ** (far + 1)


def word_norms(lengths: np.ndarray) -> np.ndarray:
    """Length of the subsequence vectors of words with so many letters, so that long words don't
    score higher for having more subsequences."""
    squares = sum(np.maximum(lengths - far, 0) * _DECAY ** (2 * far + 2) for _, far in _GAPS)
    return np.sqrt(np.maximum(squares, _DECAY ** 6))


def text_scores(texts: list[str], weights: np.ndarray, chunk_chars: int = _CHUNK_CHARS) -> np.ndarray:
    """The highest score of any word of each text; 0 for texts without letters."""
    return np.concatenate([np.zeros(0), *(_scores(chunk, weights) for chunk in text_chunks(texts, chunk_chars))])


def _scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    codes, word, ends = letters(texts)
    scores = np.zeros(len(texts))
    if len(codes):
        sums = np.zeros(len(codes))
        for at, which, weight in subsequences(codes, word):
            sums[at] += weight * weights[which]
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        by_word = np.add.reduceat(sums, starts) / word_norms(np.diff(starts, append=len(codes)))
        first = np.searchsorted(starts, np.concatenate([[0], ends[:-1]]))
        last = np.searchsorted(starts, ends)
        some = first < last
        scores[some] = np.maximum.reduceat(by_word, first[some])
    return scores


@dataclass
class ToxicityModel:
    """Weight of each subsequence, and the logistic curve from a text's score to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * text_scores(texts, self.weights) + self.offset, -30, 30)))


def _word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of single words: word number, which subsequence, weight."""
    codes, word, _ = letters(["\n\n".join(words)])  # two line feeds keep single letters apart
    word //= 2
    found = list(subsequences(codes, word))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return (np.concatenate([word[at] for at, _, _ in found]), np.concatenate([f for _, f, _ in found]),
            np.concatenate([np.full(len(at), w) for at, _, w in found]))


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel of each word with each landmark, the landmarks scaled to length one."""
    mark, which, weight = _word_features(landmarks)
    distinct, place = np.unique(which, return_inverse=True)
    table = np.zeros((len(distinct) + 1, len(landmarks)))
    np.add.at(table, (place, mark), weight)
    table /= np.maximum(np.sqrt((table ** 2).sum(axis=0)), 1e-9)
    place = np.full(_FEATURES, len(distinct))
    place[distinct] = np.arange(len(distinct))
    out = np.zeros((len(words), len(landmarks)))
    for lo in range(0, len(words), 100):
        word, which, weight = _word_features(words[lo:lo + 100])
        known = place[which] < len(distinct)
        word, which, weight = word[known], which[known], weight[known]
        order = np.argsort(word, kind="stable")
        if len(order):
            starts = np.flatnonzero(np.diff(word[order], prepend=-1))
            rows = table[place[which[order]]] * weight[order, None]
            out[lo + word[order][starts]] = np.add.reduceat(rows, starts)
    return out


def _linear_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last one the offset) of a squared-hinge machine, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ w) < 1
        a = x[active]
        weighted = (a * cost[active, None]).T
        new = np.linalg.solve(ridge * np.eye(len(w)) + weighted @ a, weighted @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def excess(toxic, clean, share: float):
    """By how many toxic texts a word exceeds three times its frequency in clean texts, one text aside.
    Words from 0 on may be what makes texts toxic, so a few clean texts may quote an insult. ``share``
    is the number of toxic texts for each clean one."""
    return toxic - 1 - 3 * share * clean


def _frequency(words: list[str], texts: np.ndarray) -> np.ndarray:
    """For each subsequence, the texts of all words that have it."""
    total = np.zeros(_FEATURES)
    for lo in range(0, len(words), 2000):
        word, which, _ = _word_features(words[lo:lo + 2000])
        pairs = np.unique(word.astype(np.int64) * _FEATURES + which)
        total += np.bincount(pairs % _FEATURES, texts[lo + pairs // _FEATURES], minlength=_FEATURES)
    return total


def fit_weights(toxic: list[list[str]], clean: dict[str, int], n_clean: int, landmarks: int = 200, rounds: int = 4) -> np.ndarray:
    """Train the machine on the suspicious words of each toxic text and on the words of clean texts,
    with the number of clean texts that have them.

    Only a few words make a text toxic, and the labels don't say which: the words are weighed first by
    how many toxic texts share their subsequences. The machine then learns from the likeliest words of
    each toxic text against all other words of clean texts, and chooses the words anew in each round."""
    others = sorted(clean)
    repeats = Counter(w for ws in toxic for w in ws)
    suspects = sorted(repeats)
    counts = [_frequency(words, np.array([texts[w] for w in words], dtype=float)) for words, texts in ((suspects, repeats), (others, clean))]
    weights = np.maximum(np.log((counts[0] + 0.5) / (len(toxic) + 1)) - np.log((counts[1] + 0.5) / (n_clean + 1)), -3.0)
    rng = np.random.default_rng(7)
    sampled = [others[i] for i in rng.permutation(len(others))[:15_000]]
    shared = np.array([excess(repeats[w], clean.get(w, 0), len(toxic) / n_clean) for w in suspects])
    ruled_out = np.zeros(len(suspects), dtype=bool)
    place = {w: i for i, w in enumerate(suspects)}
    flat = np.array([place[w] for ws in toxic for w in ws])
    bounds = np.cumsum([0] + [len(ws) for ws in toxic])
    for step in range(rounds):
        scores = text_scores(suspects, weights, _CHUNK_CHARS // 10)
        if step == 0:  # words that several toxic texts share, and hardly any clean ones, are the surest start
            scores = np.maximum(scores, 0) / max(scores.max(), 1e-9) + shared
        scores[ruled_out] = -np.inf
        # Texts labelled toxic by mistake have no word that comes near those of the others.
        best = np.maximum(np.maximum.reduceat(scores[flat], bounds[:-1]), 0)
        sure = np.log1p(best) >= 0.6 * np.median(np.log1p(best))
        least = np.repeat(np.where(sure, np.maximum(0.7 * best, 1e-9), np.inf), np.diff(bounds))
        positive = [suspects[i] for i in np.unique(flat[scores[flat] >= least])]
        if not positive:
            break
        chosen = set(positive)
        if step == 0:  # of the words that clean texts have too, only such a sure start remains
            ruled_out = np.array([w in clean and w not in chosen for w in suspects])
        background = [w for w in sampled if w not in chosen]
        nearest = [w for i in np.argsort(-text_scores(others, weights, _CHUNK_CHARS // 10))[:4000 + len(chosen)] if (w := others[i]) not in chosen]
        negative = sorted(set(background) | set(nearest))
        marks = ([positive[i] for i in rng.permutation(len(positive))[:landmarks // 2]]
                 + nearest[:landmarks // 4] + background[:landmarks // 4])
        marks = sorted(set(marks))
        inner = _kernel(marks, marks)
        mark, which, weight = _word_features(marks)
        own = np.zeros(len(marks))
        rows, places = np.unique(mark * _FEATURES + which, return_inverse=True)
        np.add.at(own, rows // _FEATURES, np.bincount(places, weight) ** 2)
        own = np.maximum(np.sqrt(own), 1e-9)
        values, vectors = np.linalg.eigh((inner / own[:, None] + (inner / own[:, None]).T) / 2)
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        _, word, _ = letters(["\n\n".join(positive + negative)])
        norms = word_norms(np.bincount(word // 2, minlength=len(positive) + len(negative)))
        x = _kernel(positive + negative, marks)
        x /= norms[:, None]
        x = x @ root
        y = np.array([1.0] * len(positive) + [-1.0] * len(negative))
        svm = _linear_svm(x, y, np.where(y > 0, 0.5 / len(positive), 0.5 / len(negative)) * len(y))
        by_mark = root @ svm[:-1] / own
        weights = np.bincount(which, weight * by_mark[mark], minlength=_FEATURES)
    return weights


def _logistic(scores: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through scores and labels, by damped Newton steps."""
    scale = max(float(np.std(scores)), 1e-9)
    x = np.column_stack([scores / scale, np.ones(len(scores))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        w = w + np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.01 * np.eye(2), slope).clip(-5, 5)
    return float(w[0] / scale), float(w[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, most_texts: int = 3000) -> ToxicityModel:
    """Train on the labelled documents that satisfy ``usable``: at most ``most_texts``, half of each
    label, chosen by a hash of ``doc_id``. The driver gets their distinct words and scores, not the
    texts. Without any toxic or any clean text, the model gives all texts the same score."""
    checkpoint_root(docs.sparkSession)
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("_id"), "toxic")
    chosen = known.where(usable)
    halves = [chosen.where(F.col("toxic") == y).orderBy(F.xxhash64("_id"), "_id").limit(most_texts // 2) for y in (0, 1)]
    sample = F.broadcast(halves[0].union(halves[1]))  # at most most_texts rows
    texts = docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_id")).select(
        F.xxhash64("doc_id", "text").alias("_text"), F.coalesce("text", F.lit("")).alias("text"), "toxic").checkpoint()
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return ToxicityModel(np.zeros(_FEATURES), 0.0, 5.0 if n.get(1) else -5.0)
    spelt = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", ""), r"\s+")  # only letters count in a word
    words = texts.select("_text", "toxic", F.explode(F.array_distinct(spelt)).alias("word")).where("word != ''")
    rates = words.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("_toxic"), F.count_if(F.col("toxic") == 0).alias("_clean"))
    rates = rates.withColumn("_suspicious", excess(F.col("_toxic"), F.col("_clean"), n[1] / n[0]) >= 0)
    clean = dict(zip(*(c.to_pylist() for c in rates.where("_clean > 0").select("word", "_clean").toArrow().columns)))
    suspects = words.where("toxic = 1").join(rates.where("_suspicious"), "word").groupBy("_text").agg(
        F.sort_array(F.collect_list("word")).alias("words"))
    toxic = [r["words"] for r in suspects.orderBy("_text").collect()]
    weights = fit_weights(toxic, clean, n[0]) if clean and toxic else np.zeros(_FEATURES)
    scores, toxic = (c.to_numpy() for c in score_toxicity(texts, ToxicityModel(weights, 1.0, 0.0), raw=True)
                     .select("score", "toxic").toArrow().columns)
    order = np.lexsort((toxic, scores))
    return ToxicityModel(weights, *_logistic(scores[order], toxic[order].astype(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, raw: bool = False) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, to the columns of ``docs``; with
    ``raw`` the score of its most conspicuous word instead.

    Null and empty texts score as texts without any conspicuous word. A column ``score`` of the
    input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.offset))

    @F.pandas_udf("double")
    def probability(texts):
        import pandas as pd

        weights, slope, offset = shared.value
        texts = [t or "" for t in texts]
        found = text_scores(texts, weights) if raw else ToxicityModel(weights, slope, offset).probabilities(texts)
        return pd.Series(found, dtype="float64")

    return docs.withColumn("score", probability("text"))


def tolerable_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    text = docs.select(*docs.columns, F.col("text").alias("_judged"))
    scored = score_toxicity(text.select(F.struct(*docs.columns).alias("_row"), F.col("_judged").alias("text")), model)
    return scored.where(F.col("score") < threshold).select("_row.*")
