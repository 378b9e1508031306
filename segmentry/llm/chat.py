"""Chat formatting with a loss mask aligned to the text.

A conversation is written out whole and encoded once. The tokenizer reports
which characters each token stands for, and binary search finds the tokens of
each assistant text among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from segmentry.llm.encoding import tokenizer_path

START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ROWS_AT_ONCE = 100
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(BREAK) + "(.*?)" + re.escape(END), re.DOTALL)
_FORMATTED = ("conv_id long, formatted string, token_ids array<int>, token_starts array<int>,"
              " token_ends array<int>, loss array<boolean>")


def escape(text: str) -> str:
    """Text in which no control string can begin; ``unescape`` undoes it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where its assistant texts stand."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = escape(turn["role"] or ""), escape(turn["text"] or "")
        at += len(START) + len(role) + len(BREAK)
        if turn["role"] == "assistant":
            spans.append((at, at + len(text)))
        parts += [START, role, BREAK, text, END]
        at += len(text) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn, read back."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_texts(formatted: str, starts: list[int], ends: list[int], loss: list[bool]) -> list[str]:
    """The texts under the mask, read back; tokens side by side make one text."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], np.asarray(loss, np.int8), [0]])))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in edge.reshape(-1, 2)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(x, special=True, normalized=False) for x in (START, BREAK, END)])
    return tokenizer


def _format(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for whole in batches:
            for begin in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(begin, ROWS_AT_ONCE)
                rendered = [render(turns) for turns in batch["turns"].to_pylist()]
                coded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                rows = []
                for (_, spans), tokens in zip(rendered, coded, strict=True):
                    starts, ends = np.array(tokens.offsets, np.int32).reshape(-1, 2).T
                    loss = np.zeros(len(starts), bool)
                    for low, high in spans:
                        loss[np.searchsorted(starts, low):np.searchsorted(starts, high)] = True
                    rows.append((tokens.ids, starts, ends, loss))
                ids, starts, ends, loss = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"], pa.array([text for text, _ in rendered]),
                     *(pa.array(x, pa.list_(pa.int32())) for x in (ids, starts, ends)),
                     pa.array(loss, pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "token_ids", "token_starts", "token_ends", "loss"])
    return run


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per conversation with its text, its tokens and their loss mask.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in order
    of turn, then role, then text, nulls first. Null roles and texts count as
    empty; rows with a null ``conv_id`` make one conversation. The mask covers
    the assistant's texts and nothing else. Token starts and ends count code
    points of ``formatted``.
    """
    return (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .mapInArrow(_format(tokenizer or tokenizer_path()), _FORMATTED))
