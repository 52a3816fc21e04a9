"""Conversations as training texts, with a mask over the tokens that a model learns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is <s>[INST]role[/INST]text</s>.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_CONTROL_LIKE = re.compile(r"([<\[])(\\*/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")


def escape(text: str) -> str:
    """Put a backslash into every control string; one that has some gets one more."""
    return _CONTROL_LIKE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]], learned: str) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the spans of the texts of role ``learned``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<s>[INST]{escape(role)}[/INST]", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</s>"]
        at += len(head) + len(body) + len("</s>")
    return "".join(parts), spans


def tokens_in_spans(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the sorted ``spans``, found by binary search."""
    mask = np.zeros(len(starts) + 1, dtype=np.int64)
    for lo, hi in spans:
        if lo < hi:
            mask[np.searchsorted(ends, lo, side="right")] += 1
            mask[np.searchsorted(starts, hi, side="left")] -= 1
    return np.cumsum(mask[:-1]) > 0


def format_conversations(turns: DataFrame, model: str, learned: str = "assistant") -> DataFrame:
    """Render each conversation as one text, encode it once, and mark the tokens to learn.

    ``model`` is the text of a byte-level ``tokenizers`` file; the control strings become
    tokens of their own behind its vocabulary, so no token reaches across the edge of a turn.
    Returns ``conv_id, formatted, ids, starts, ends`` (character span of each token) and
    ``loss`` (whether it belongs to a text of role ``learned``).

    Turns are put in the order of ``turn``, then role and text; repeated rows stay. Null roles
    and texts are empty, rows with a null ``conv_id`` form one conversation, and other columns are
    ignored. A conversation is held by one task.
    """
    shared = turns.sparkSession.sparkContext.broadcast(model)

    def render_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import AddedToken, Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.add_tokens([AddedToken(c, normalized=False) for c in CONTROL])
        tokenizer.encode_special_tokens = True
        for batch in batches:
            for conv_id, rows in zip(batch["conv_id"], batch["turns"]):
                text, spans = render([(t["role"], t["text"]) for t in rows.as_py()], learned)
                encoded = tokenizer.encode(text, add_special_tokens=False)
                offsets = np.array(encoded.offsets, dtype=np.int32).reshape(-1, 2)
                mask = tokens_in_spans(offsets[:, 0], offsets[:, 1], spans)
                columns = [encoded.ids, offsets[:, 0], offsets[:, 1]]
                yield pa.record_batch(
                    [pa.array([conv_id.as_py()], conv_id.type), pa.array([text]),
                     *[pa.array([c], pa.list_(pa.int32())) for c in columns], pa.array([mask], pa.list_(pa.bool_()))],
                    names=["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    empty = F.lit("")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    return grouped.mapInArrow(render_batch, f"conv_id {dict(turns.dtypes)['conv_id']}, formatted string, ids array<int>, "
                                            "starts array<int>, ends array<int>, loss array<boolean>")


def learned_texts(text: str, starts: list[int], ends: list[int], loss: list[bool]) -> list[str]:
    """The texts under the loss mask, one for each run of tokens, as they were written."""
    runs: list[list[int]] = []
    last = False
    for start, end, on in zip(starts, ends, loss):
        if on and last:
            runs[-1][1] = max(runs[-1][1], end)
        elif on:
            runs.append([start, end])
        last = on
    return [unescape(text[a:b]) for a, b in runs]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they hold, for comparison with the source.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed per turn),
    ``loss_chars, loss_sha256`` (of all text under the loss mask) and ``formatted_chars``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = [(unescape(r), unescape(t)) for r, t in _TURN.findall(text)]
                learned = "".join(learned_texts(text, row["starts"], row["ends"], row["loss"]))
                said = "".join(f"{r}\n{t}\n" for r, t in turns)
                rows.append((row["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.record_batch([pa.array(list(c), batch.schema.field("conv_id").type if not i else None)
                                   for i, c in enumerate(zip(*rows))], names=names)

    return formatted.mapInArrow(digest, f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
                                        "loss_chars long, loss_sha256 string, formatted_chars long")
