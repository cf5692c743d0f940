"""Conversations as training text, with a loss mask aligned to tokens."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MARK = "<|endoftext|>"  # the vocabulary's one special token, so no token reaches across it
LEARNT_ROLE = "assistant"
PART_CHARS = 4_000_000
_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, ``<\\|`` and so on: no control string is left."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the character spans of the turns to learn from.

    A turn is a mark, its role, a mark, its text and a mark.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escape(role)}{MARK}", escape(text)
        begin = at + len(head)
        at = begin + len(body) + len(MARK)
        parts += [head, body, MARK]
        if role == LEARNT_ROLE:
            spans.append((begin, begin + len(body)))
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``render`` was given."""
    pieces = formatted.split(MARK)
    return [(unescape(role), unescape(text)) for role, text in zip(pieces[1::3], pieces[2::3])]


def learnt_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The token ranges (first, end) that overlap each span, by binary search in the sorted offsets."""
    bounds = np.array(offsets, np.int64).reshape(-1, 2)
    first = np.searchsorted(bounds[:, 1], [begin for begin, _ in spans], side="right")
    end = np.searchsorted(bounds[:, 0], [end for _, end in spans], side="left")
    return [(int(a), int(b)) for (begin, stop), a, b in zip(spans, first, end) if begin < stop]


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Conversations by ``turn``, rendered and encoded: ``conv_id``, ``part``, ``formatted``, ``token_ids``, ``loss_tokens``, ``loss_chars``.

    A conversation is rendered whole and encoded once with offsets.
    ``loss_tokens`` are the ranges of token positions that belong to assistant
    texts, ``loss_chars`` the characters those tokens cover. Rows with the same turn
    go by role and text; null roles and texts are empty, and rows without an id
    form one conversation. Tasks read sorted rows one by one: a
    conversation of over ``PART_CHARS`` characters is put out in parts, cut between
    turns, where no token reaches across, so none has to fit into memory.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = conversations.select("conv_id", "turn", text("role"), text("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    pairs = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    id_type = ordered.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(vocabulary)

        def formatted(kind: pa.DataType, conv_id, part: int, turns: list[tuple[str, str]]) -> pa.RecordBatch:
            text, spans = render(turns)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            learnt = learnt_tokens(encoded.offsets, spans)
            covered = [{"first": encoded.offsets[a][0], "end": encoded.offsets[b - 1][1]} for a, b in learnt]
            columns = [
                pa.array([conv_id], kind), pa.array([part], pa.int32()), pa.array([text]), pa.array([encoded.ids], pa.list_(pa.int32())),
                pa.array([[{"first": a, "end": b} for a, b in learnt]], pairs), pa.array([covered], pairs),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "formatted", "token_ids", "loss_tokens", "loss_chars"])

        kind, now, part, turns, size = None, None, 0, [], 0
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if turns and (conv_id != now or size > PART_CHARS):
                    yield formatted(kind, now, part, turns)
                    part, turns, size = part + 1 if conv_id == now else 0, [], 0
                now = conv_id
                turns.append((role, text))
                size += len(text)
        if turns:
            yield formatted(kind, now, part, turns)

    spans = "array<struct<first:int,end:int>>"
    return ordered.mapInArrow(run, f"conv_id {id_type}, part int, formatted string, token_ids array<int>, loss_tokens {spans}, loss_chars {spans}")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the rows of ``format_conversations`` hold, per conversation: turns, learnt text and their digests.

    The input must come straight from there: the parts of a conversation are read in order.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(kind: pa.DataType) -> pa.RecordBatch:
            values = [now, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars]
            return pa.RecordBatch.from_arrays([pa.array([v], kind if i == 0 else None) for i, v in enumerate(values)], names=names)

        kind, started = None, False
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv_id, part, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    if started:
                        yield row(kind)
                    now, n_turns, n_loss, n_chars, turns, loss, started = conv_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256(), True
                for role, said in parse(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learnt = unescape(text[span["first"] : span["end"]])
                    n_loss += len(learnt)
                    loss.update(learnt.encode())
                n_chars += len(text)
        if started:
            yield row(kind)

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "part", "formatted", "loss_chars").mapInArrow(
        run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def check_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations with the 50k byte-level vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``) and read them back."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_back(format_conversations(conversations, file))
