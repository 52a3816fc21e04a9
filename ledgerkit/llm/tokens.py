"""Exact token counts of texts and of their prefixes, and a tokenizer that encodes words once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, islice, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.words import text_chunks

_MOST_WORDS = 1_000_000
# Words that are encoded as one text.
_RUN_WORDS = 200


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a ``tokenizers`` file in ``folder`` (by default ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes words with a lower-casing tokenizer that splits at white space and between letters
    and punctuation, and whose pieces show where a word ends. ``make`` turns an array of ids into
    what is kept and returned for a word; it must add up, like a count or bytes. The first million
    distinct words are remembered, which covers the frequent ones; others are encoded again when
    they come back."""

    def __init__(self, model: str, make: Callable[[np.ndarray], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(model)
        # For words of lower-case Latin letters there is nothing to normalise or to split.
        self.letters = Tokenizer.from_str(model)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        pieces = self.letters.get_vocab()
        self.last = np.zeros(max(pieces.values()) + 1, dtype=bool)
        self.last[[i for piece, i in pieces.items() if piece.endswith(self.letters.model.end_of_word_suffix)]] = True
        self.make = make
        self.known: dict[str, object] = {"": make(np.empty(0, dtype="<u4"))}

    @classmethod
    def of_worker(cls, shared: Broadcast, make: Callable[[list[int]], object]) -> WordEncoder:
        """The encoder of this Python worker: it stays with the broadcast model, so the next task
        on the same worker finds the words of the last one."""
        if not hasattr(shared, "encoder"):
            shared.encoder = cls(shared.value, make)
        return shared.encoder

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[list[str], list]]:
        """The words of each text and what is kept for them, encoding a few megabytes at a time."""
        for chunk in text_chunks(texts):
            words = [spaced_words(text) for text in chunk]
            found = iter(self.encode(list(chain.from_iterable(words))))
            for own in words:
                yield own, list(islice(found, len(own)))

    def encode(self, words: list[str]) -> list:
        found = list(map(self.known.get, words))
        if None in found:
            made = self._encode_new({w for w, f in zip(words, found) if f is None})
            if len(self.known) < _MOST_WORDS:
                self.known.update(made)
            found = [made[w] if f is None else f for w, f in zip(words, found)]
        return found

    def _encode_new(self, words: set[str]) -> dict[str, object]:
        # Lower-casing can add a mark to a letter (İ), which then belongs to the punctuation behind it.
        stems = {w: stem if (stem := w.rstrip(punctuation)).lower().isalpha() else w for w in words}
        parts = set(stems.values()) | {w[len(stem):] for w, stem in stems.items()}
        made = {part: self.known[part] for part in parts if part in self.known}
        plain, other = [], []
        for part in parts - made.keys():
            (plain if part.isalpha() and _is_latin(part) and part == part.lower() else other).append(part)
        for part, encoded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            made[part] = self.make(np.array(encoded.ids, dtype="<u4"))
        runs = [" ".join(plain[i:i + _RUN_WORDS]) for i in range(0, len(plain), _RUN_WORDS)]
        ids = [np.array(e.ids, dtype="<u4") for e in self.letters.encode_batch_fast(runs, add_special_tokens=False)]
        if ids:
            joined = np.concatenate(ids)
            bounds = [0, *(np.flatnonzero(self.last[joined]) + 1).tolist()]
            made |= {part: self.make(joined[a:b]) for part, (a, b) in zip(plain, pairwise(bounds), strict=True)}
        return {w: made[stem] if w == stem else made[stem] + made[w[len(stem):]] for w, stem in stems.items()}


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def spaced_words(text: str) -> list[str]:
    """Cut a text at blanks and line feeds. Texts of Latin letters are lower-cased first, as the
    tokenizer does itself, so that fewer distinct words are left (not where one may hold a
    special token)."""
    if "<|" not in text and _is_latin(text):
        text = text.lower()
    return text.replace("\n", " ").split(" ")


class PrefixCounts:
    """Token counts of the prefixes of one text.

    The count up to the end of each word is the count up to the word before plus the word's
    own, so one pass gives all of them. A prefix that ends within a word adds the tokens of
    that piece of a word; the text is never encoded again.
    """

    def __init__(self, words: list[str], counts: list[int], encoder: WordEncoder):
        self.words, self.encoder = words, encoder
        self.totals = np.cumsum(np.fromiter(counts, np.int64, len(counts)))
        self.ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1) - 1

    def count(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters."""
        word = int(np.searchsorted(self.ends, chars))
        before = int(self.totals[word - 1]) if word else 0
        start = int(self.ends[word - 1]) + 1 if word else 0
        return before + (self.encoder.encode([self.words[word][:chars - start]])[0] if chars > start else 0)

    def fitting(self, budget: int) -> int:
        """Characters of the longest prefix of whole words with at most ``budget`` tokens."""
        words = int(np.searchsorted(self.totals, budget, side="right"))
        return int(self.ends[words - 1]) if words else 0


def count_tokens(docs: DataFrame, model: str, limit: int) -> DataFrame:
    """Exact token counts of whole texts, and where to cut those over ``limit`` tokens.

    ``model`` is the text of a ``tokenizers`` file that lower-cases and drops white space.
    Returns ``doc_id, n_bytes`` (UTF-8), ``n_tokens, over_limit`` and ``fitting_chars``, the
    length of the longest prefix of whole words within the limit. Null texts count as empty;
    repeated rows stay apart and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of_worker(shared, len)
        for batch in batches:
            prefixes = (PrefixCounts(*found, encoder) for found in encoder.encode_texts(batch["text"].to_pylist()))
            found = [(int(p.totals[-1]), p.fitting(limit)) for p in prefixes]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array([f[0] for f in found], pa.int64()),
                                   pa.array([f[1] for f in found], pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        count, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long, fitting_chars long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")
