"""Conversations as training text, with token ids and a mask of what to learn from.

A conversation is rendered whole and encoded once.  The encoder tells where in
the text each token lies; the assistant's texts lie at known places too, in
order, so a binary search finds the tokens of each.  The marks between turns are
tokens of their own, which keeps every other token inside one text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from parkwing.llm.bpe import tokenizer_file
from parkwing.llm.turns import conversations_of, in_turn_order

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
"""A turn reads TURN role TEXT text END."""

PART_CHARS = 4_000_000
"""A longer conversation is formatted in parts, cut between turns."""

# Control strings of this and other common templates; a backslash behind the bracket disarms them.
_CONTROL = r"(?=\||/?s>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """The text with its control strings disarmed; ``unescape`` gives it back."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_conversations(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Render and encode every conversation of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, part, text, tokens, starts and ends (each token's place in the
    text, in characters) and loss (whether the token belongs to an assistant's
    text).  ``path`` names a tokenizer file (by default ``byte_bpe_50k.json`` in
    the folder that TOKENIZER_DIR names).

    Rows go by turn, null turns first, equal ones by role and text; repeated rows
    stay.  A null role or text is empty.  Parts count from 0; there is one unless
    the conversation is longer than ``PART_CHARS``.  The tokens of the parts
    together are those of the whole.  Other columns are ignored."""
    with open(tokenizer_file(path, "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(spec)
        tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
        done, size = [], 0
        for conv, turns in conversations_of(batches):
            for part, (text, spans) in enumerate(render(turns)):
                done.append((conv, part, text, *encode(tokenizer, text, spans)))
                size += len(text)
                if size > PART_CHARS:
                    yield _batch(done)
                    done, size = [], 0
        if done:
            yield _batch(done)
    ordered = in_turn_order(rows, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return ordered.mapInArrow(run, "conv_id long, part int, text string, tokens array<int>, starts array<int>, ends array<int>, loss array<boolean>")


_NUMBERS = pa.list_(pa.int32())
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("tokens", _NUMBERS),
                        ("starts", _NUMBERS), ("ends", _NUMBERS), ("loss", pa.list_(pa.bool_()))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FORMATTED)], schema=_FORMATTED)


def render(turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """The text of a conversation, in parts, and where each assistant's text lies in it."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
        if at > PART_CHARS:
            yield "".join(pieces), spans
            pieces, spans, at = [], [], 0
    if pieces:
        yield "".join(pieces), spans


def encode(tokenizer: Tokenizer, text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, where each begins and ends, and whether it lies in one of the sorted spans."""
    coded = tokenizer.encode(text, add_special_tokens=False)
    starts, ends = np.array(coded.offsets, np.int32).reshape(-1, 2).T
    begin, stop = np.array(spans, np.int32).reshape(-1, 2).T
    change = np.zeros(len(starts) + 1, np.int32)
    np.add.at(change, np.searchsorted(ends, begin, "right"), 1)
    np.add.at(change, np.searchsorted(starts, stop, "left"), -1)
    return np.array(coded.ids, np.int32), starts, ends, np.cumsum(change[:-1]) > 0


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say and teach, taken from their text, places and mask alone.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 (of all text under the mask) and
    formatted_chars.  Takes the rows as ``format_conversations`` returns them,
    with the parts of a conversation together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, parts in conversations_of(batches):
            turns, loss, n, learned, chars = sha256(), sha256(), 0, 0, 0
            for text, starts, ends, mask in parts:
                chars += len(text)
                for role, said in _TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n += 1
                for taught in masked_texts(text, np.array(starts, int), np.array(ends, int), np.array(mask, bool)):
                    loss.update(taught.encode())
                    learned += len(taught)
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learned,
                                               "loss_sha256": loss.hexdigest(), "formatted_chars": chars}])
    return formatted.select("conv_id", "text", "starts", "ends", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def masked_texts(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> Iterator[str]:
    """The text under each run of masked tokens."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    for first, last in zip(edges[0::2], edges[1::2]):
        yield unescape(text[starts[first]:ends[last - 1]])
