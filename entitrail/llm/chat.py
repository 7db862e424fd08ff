"""Conversations as training text, with a loss mask over its tokens.

A conversation is rendered whole and encoded once with offsets.  Where each
turn's text lies is known from rendering, so a binary search of the sorted
token offsets gives the tokens that belong to the assistant.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from entitrail.llm.rows import with_derived

#: The tokenizer's special string.  It stands before each role, each text and at the end.
MARK = "<|endoftext|>"
#: The role whose texts are learned.
LEARNED = "assistant"


def escaped(text: str) -> str:
    """The text without any ``<|``, which starts control strings: ``<|`` becomes ``<!|``, ``<!|`` becomes ``<!!|``."""
    return re.sub(r"<(!*)\|", r"<!\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<!(!*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text, and where in it the learned texts lie."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escaped(role)}{MARK}", escaped(text)
        parts += head, body
        at += len(head) + len(body)
        if role == LEARNED:
            spans.append((at - len(body), at))
    return "".join(parts) + MARK, spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made from."""
    parts = [unescaped(p) for p in formatted.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2]))


@lru_cache(2)
def chat_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer whose offsets cover white space too."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    return tokenizer


def encode(formatted: str, spans: list[tuple[int, int]], tokenizer: Tokenizer) -> tuple[list[int], list[int]]:
    """Token ids, and 1 for each token that lies in one of the sorted spans, else 0.

    Marks are single tokens, so no token reaches over the end of a span.
    """
    encoding = tokenizer.encode(formatted, add_special_tokens=False)
    starts = np.array([a for a, _ in encoding.offsets])
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    change = np.zeros(len(starts) + 1, np.int8)
    np.add.at(change, np.searchsorted(starts, first), 1)
    np.add.at(change, np.searchsorted(starts, last), -1)
    return encoding.ids, np.cumsum(change[:-1]).tolist()


def learned_texts(ids: list[int], mask: list[int], tokenizer: Tokenizer) -> list[str]:
    """The texts under the loss mask, read back from the token ids."""
    edges = np.flatnonzero(np.diff(np.array([0, *mask, 0])))
    runs = zip(edges[::2].tolist(), edges[1::2].tolist())
    return [unescaped(tokenizer.decode(ids[a:b], skip_special_tokens=False)) for a, b in runs]


def formatted_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conv_id``, ``formatted``, ``ids`` and ``loss_mask``: one row per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in
    order of ``turn``, nulls first, and of role and text where it is equal;
    repeated rows are kept.  Null roles and texts are empty.  Rows with a null
    ``conv_id`` are one conversation.  A conversation is one example, so its
    turns come together in one row.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", *text))).alias("turns"))

    def formatted(rows):
        made, spans = render([(r["role"], r["text"]) for r in rows])
        return made, *encode(made, spans, chat_tokenizer(tokenizer_path))

    return with_derived(whole, ["conv_id"], ["turns"], formatted, "formatted string, ids array<int>, loss_mask array<int>")
