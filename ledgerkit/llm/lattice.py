"""Log-probability of texts under a lattice of subwords.

A word can be cut into the pieces of a subword vocabulary in many ways. Each piece has a
probability, a way of cutting has the product of its pieces, and a word has the sum over all
ways, found by a forward recursion over its bytes. A word seen in training also has one arc of
its own that spans it whole. Words are independent, and each text ends with an end token.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.words import mix
from ledgerkit.session import checkpoint_root

# Most words whose counts are sent to every task; all others are joined.
HEAD_WORDS = 200_000
_MOST_WORDS = 500_000
_LONGEST_ARC = 15
_BASE = 0x9E3779B97F4A7C15
_LETTER = mix(np.arange(1, 257, dtype=np.uint64))


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a ``sentencepiece`` file in ``folder`` (by default ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    """A vocabulary entry as bytes; the mark of a word's start is a space."""
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


class Lattice:
    """Pieces with their log-probabilities, looked up by hash."""

    def __init__(self, pieces: dict[bytes, float]):
        keys = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.logs = keys[order], np.array(list(pieces.values()))[order]
        self.longest = max(map(len, pieces))

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * _BASE + int(_LETTER[byte])) % (1 << 64)
        return value

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural log of the summed probability of all ways to cut each word."""
        out = np.empty(len(words))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        start = 0
        while start < len(order):
            width = len(words[order[start]]) + 1
            stop = start
            while stop < len(order) and len(words[order[stop]]) + 1 == width and (stop - start) * width < 1_000_000:
                stop += 1
            group = order[start:stop]
            letters = np.frombuffer(b"".join(b" " + words[i] for i in group), np.uint8).reshape(-1, width)
            out[group] = self._forward(letters)
            start = stop
        return out

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        """The recursion over words of one length: what reaches each byte comes from every
        earlier one over the piece in between."""
        reached = [np.zeros(len(letters))]
        hashes: list[np.ndarray] = []
        for end in range(letters.shape[1]):
            code = _LETTER[letters[:, end]]
            hashes = [h * np.uint64(_BASE) + code for h in hashes[-self.longest + 1:]] + [code]
            total = np.full(len(letters), -np.inf)
            for back, value in enumerate(reversed(hashes)):
                at = np.minimum(np.searchsorted(self.keys, value), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[at] == value)
                if len(hit):
                    total[hit] = np.logaddexp(total[hit], reached[end - back][hit] + self.logs[at[hit]])
            reached.append(total)
            if len(reached) > self.longest + 1:
                reached[-self.longest - 2] = np.empty(0)
        return reached[-1]


def count_words(rows: DataFrame) -> DataFrame:
    """``word, count`` over texts (``text`` as bytes, ``train``): the count covers training texts
    only, and words of other texts alone have 0. Words are runs of bytes other than ASCII white
    space, with A-Z lower-cased; each task adds up its own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                   names=["word", "count"])

        for batch in batches:
            for text, train in zip(batch["text"].to_pylist(), batch["train"].to_pylist()):
                words = text.lower().split()
                if train:
                    found.update(words)
                else:
                    found.update(dict.fromkeys(words, 0))
            if len(found) > _MOST_WORDS:
                yield counted()
                found.clear()
        if found:
            yield counted()

    return (rows.select("text", "train").mapInArrow(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def piece_probabilities(words: DataFrame, vocabulary: bytes, frequent: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probability of each piece: how often the vocabulary's own cuts of all training words
    use it, plus what its score in the vocabulary says, which orders pieces by frequency. The
    ``frequent`` words are pieces too, by their counts, so longer words can start with them."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=shared.value)
        total = np.zeros(model.get_piece_size())
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            for lo in range(0, len(texts), 10_000):
                ids = model.encode(texts[lo:lo + 10_000], num_threads=1)
                weights = np.repeat(batch["count"].to_numpy()[lo:lo + 10_000], [len(i) for i in ids])
                total += np.bincount([i for word in ids for i in word], weights, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=vocabulary)
    # At most one row for each piece of the vocabulary.
    counts = dict(words.where("count > 0").mapInArrow(cut, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect())
    weights: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = piece_bytes(model.id_to_piece(i), model.is_byte(i))
            weights[piece] = weights.get(piece, 0.0) + counts.get(i, 0.0) + 1 / (2 - min(model.get_score(i), 0.0))
    for word, n in frequent.items():
        if n and len(word) <= _LONGEST_ARC:
            weights[b" " + word] = weights.get(b" " + word, 0.0) + n
    total = sum(weights.values())
    return {piece: float(np.log(w / total)) for piece, w in weights.items()}


def score_texts(docs: DataFrame, train: Column, vocabulary: bytes, whole_words: float = 0.8) -> DataFrame:
    """Score whole texts with a model learned from the rows where ``train`` holds.

    Returns ``doc_id, trained`` (the value of ``train``), ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (the sum of
    log10((c + 0.5) / (N + 0.5 (V + 1))) over tokens, c their count in training, N all and V
    distinct training tokens) and ``score``, the log10 probability under the lattice, in which a
    word's own arc has the share ``whole_words``. After each word the text ends with the share of
    ends among training tokens.

    Counts of frequent words go to every task; rare ones are joined, so nothing that grows with
    the corpus is held in one place. Null texts are empty, repeated rows are scored apart, other
    columns are ignored, and without training rows every count is 0.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    words = count_words(rows).checkpoint()
    ends = rows.where("train").count()
    total, distinct = words.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)

    # Words by half octaves of their count; the head starts where it has few enough words.
    octave = F.floor(F.log2(F.col("count") + 1) * 2)
    by_octave = sorted(words.groupBy(octave).agg(F.count("*")).collect(), reverse=True)
    sizes = np.cumsum([n for _, n in by_octave])
    kept = int(np.searchsorted(sizes, HEAD_WORDS, side="right"))
    lowest = by_octave[kept - 1][0] if kept else 1_000
    head = words.where(octave >= lowest).collect()  # at most HEAD_WORDS rows
    lattice = Lattice(piece_probabilities(words, vocabulary, {bytes(r["word"]): r["count"] for r in head}))

    end_share = (ends + 0.5) / (total + 1)  # the words share the rest

    def word_scores(found: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
        spelled = np.log(1 - whole_words) + lattice.log_probabilities(found)
        with np.errstate(divide="ignore"):
            whole = np.log(whole_words * counts / max(total - ends, 1))
        return base, (np.log1p(-end_share) + np.logaddexp(spelled, whole)) / np.log(10)

    head_words = [bytes(r["word"]) for r in head]
    head_counts = np.array([r["count"] for r in head], dtype=np.float64)
    head_base, head_score = word_scores(head_words, head_counts)
    end_base = float(np.log10((ends + 0.5) / (total + 0.5 * (distinct + 1))))
    end_score = float(np.log10(end_share))
    shared = spark.sparkContext.broadcast((head_words, np.column_stack([head_base, head_score, head_counts > 0])))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shared.value
        place = {w: i for i, w in enumerate(known)}
        values = np.vstack([values, np.zeros(3)])
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text, trained in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "train"))):
                found = text.lower().split()
                at = [place.get(w, -1) for w in found]
                base, score, seen = values[at].sum(axis=0) if at else (0.0, 0.0, 0)
                # No word holds a space, so this key joins with nothing.
                out.append((row, doc_id, trained, b" %d" % row, 0, len(found) + 1, int(seen) + (ends > 0),
                            base + end_base, score + end_score))
                rare = Counter(w for w, i in zip(found, at) if i < 0)
                out += [(row, doc_id, trained, w, n, 0, 0, 0.0, 0.0) for w, n in rare.items()]
                row += 1
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    names = ["row", "doc_id", "trained", "word", "n", "tokens", "known", "base", "score"]
    id_type = dict(docs.dtypes)["doc_id"]
    types = [pa.int64(), pa.int32() if id_type == "int" else pa.int64() if id_type == "bigint" else pa.string(),
             pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    parts = rows.mapInArrow(look_up, f"row long, doc_id {id_type}, trained boolean, word binary, n long, tokens long, "
                                     "known long, base double, score double")

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["count"].to_numpy()
            base, score = word_scores(batch["word"].to_pylist(), counts.astype(np.float64))
            yield pa.record_batch([batch["word"], pa.array(counts > 0), pa.array(base), pa.array(score)],
                                  names=["_word", "_known", "_base", "_score"])

    rare = words.where(octave < lowest).mapInArrow(score_rare, "_word binary, _known boolean, _base double, _score double")
    joined = parts.join(rare, F.col("word") == F.col("_word"), "left")
    times = lambda column: F.coalesce(F.col("n") * F.col(column), F.lit(0))
    return (joined.groupBy("row", "doc_id", "trained").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("_known"), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + times("_base")).alias("base_score"), F.sum(F.col("score") + times("_score")).alias("score"))
        .select("doc_id", "trained", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))
