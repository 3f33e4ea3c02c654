"""Write conversations as training text with a mask over what the model should learn to say.

A turn becomes ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a
line feed.  Texts may contain such control strings themselves: every ``<|`` in
them gets a backslash, and one more if it already has some, so a control string
in the output is always a real one and the original can be read back exactly.

Texts are assembled column by column: the lengths of all segments of a batch give
every segment's place, and the bytes of all roles and all texts are copied into one
buffer, which is the Arrow column, without building a string per turn.

A very long conversation is written in parts of a bounded number of turns, each
by a task of its own; other conversations have one part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = b"<|im_start|>", b"<|im_end|>\n"
_TURN = re.compile(rb"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ESCAPED = re.compile(rb"<\\(\\*)\|")
# Longer parts are cut between turns, which bounds a task's memory.
_MAX_PART_BYTES = 64_000_000


def escape(texts: pa.Array) -> pa.Array:
    """Add a backslash within every ``<|``, ``<\\|``, ``<\\\\|`` and so on; nulls become empty."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\\\1|")


def unescape(text: bytes) -> bytes:
    """Undo ``escape``."""
    return _ESCAPED.sub(rb"<\1|", text)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in a row, and the length of each string."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return values, np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One buffer with all turns formatted in a row; where each turn, its text and the text's end lie."""
    role_bytes, role_sizes = _bytes_of(pc.replace_substring(escape(roles), "\n", "<|n|>"))
    text_bytes, text_sizes = _bytes_of(escape(texts))
    sizes = len(START) + role_sizes + 1 + text_sizes + len(END)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    role_at = bounds[:-1] + len(START)
    text_at = role_at + role_sizes + 1
    out = np.empty(bounds[-1], np.uint8)
    out[bounds[:-1, None] + np.arange(len(START))] = np.frombuffer(START, np.uint8)
    out[text_at - 1] = ord("\n")
    out[(text_at + text_sizes)[:, None] + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    for values, lengths, at in ((role_bytes, role_sizes, role_at), (text_bytes, text_sizes, text_at)):
        shifts = at - (np.cumsum(lengths) - lengths)
        out[np.arange(len(values)) + np.repeat(shifts, lengths)] = values
    return out, bounds, text_at, text_at + text_sizes


def format_conversations(turns: DataFrame, learned_roles: tuple[str, ...] = ("assistant",), turns_per_part: int = 4096,
                         conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id, part, piece, n_turns, formatted, loss_spans``.

    Turns are ordered by number, then by role and text.  ``loss_spans`` are the
    byte ranges ``(start, end)`` of ``formatted`` that hold the texts of
    ``learned_roles``.  A conversation with turn numbers from ``turns_per_part``
    up has several rows, in the order of ``part`` and ``piece``.  Null roles and
    texts count as empty; turns without a conversation form one of their own.
    """
    named = turns.select(F.col(conv_id).cast("long").alias("conv_id"),
                         F.coalesce(F.floor(F.col(turn) / turns_per_part), F.lit(-1)).cast("long").alias("part"),
                         F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                         F.coalesce(text, F.lit("")).alias("text"))
    ordered = named.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, piece = None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            starts = _part_starts(table)
            if starts[-1]:
                yield _parts(table.slice(0, starts[-1]), starts[:-1], learned_roles, piece)
                piece = 0
            held = table.slice(starts[-1])
            if held.nbytes > _MAX_PART_BYTES:
                yield _parts(held, np.array([0]), learned_roles, piece)
                held, piece = held.slice(0, 0), piece + 1
        if held is not None and held.num_rows:
            yield _parts(held, _part_starts(held), learned_roles, piece)

    return ordered.mapInArrow(formatted, "conv_id long, part long, piece int, n_turns long, formatted string, "
                                         "loss_spans array<struct<start:long,end:long>>")


def _part_starts(table: pa.Table) -> np.ndarray:
    """Rows at which another conversation or part begins."""
    keys = [(table[c].is_null().to_numpy(), pc.fill_null(table[c], 0).to_numpy()) for c in ("conv_id", "part")]
    new = np.zeros(max(0, table.num_rows - 1), bool)
    for column in (x for key in keys for x in key):
        new |= column[1:] != column[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def _parts(table: pa.Table, starts: np.ndarray, learned_roles: tuple[str, ...], piece: int) -> pa.RecordBatch:
    table = table.combine_chunks()
    roles, texts = (table[c].chunk(0) for c in ("role", "text"))
    out, bounds, text_at, text_end = assemble(roles, texts)
    ends = np.append(starts[1:], table.num_rows)
    learned = pc.is_in(roles, pa.array(learned_roles, pa.string())).to_numpy(zero_copy_only=False)
    counts = np.concatenate([[0], np.cumsum(learned)])
    origin = np.repeat(bounds[starts], ends - starts)
    spans = pa.StructArray.from_arrays([pa.array((x - origin)[learned]) for x in (text_at, text_end)], ["start", "end"])
    edges = np.append(bounds[starts], bounds[-1]).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        table["conv_id"].chunk(0).take(pa.array(starts)), table["part"].chunk(0).take(pa.array(starts)),
        pa.array([piece] + [0] * (len(starts) - 1), pa.int32()), pa.array((ends - starts).astype(np.int64)),
        pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(out)),
        pa.ListArray.from_arrays(pa.array(np.append(counts[starts], counts[-1]).astype(np.int32)), spans),
    ], names=["conv_id", "part", "piece", "n_turns", "formatted", "loss_spans"])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns that a formatted text was made from."""
    return [(unescape(role.replace(b"<|n|>", b"\n")).decode(), unescape(text).decode())
            for role, text in _TURN.findall(formatted.encode())]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and summarise each, to compare with its source.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` the original texts under the loss mask;
    ``formatted_chars`` is the length of the formatted text.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or state[0] != row["conv_id"]:
                    done += [state] if state else []
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["formatted"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                data = row["formatted"].encode()
                for span in row["loss_spans"]:
                    text = unescape(data[span["start"]:span["end"]])
                    state[3] += len(text.decode())
                    state[4].update(text)
                state[5] += len(row["formatted"])
            yield _digest_batch(done, names)
        if state:
            yield _digest_batch([state], names)

    return formatted.select("conv_id", "part", "piece", "formatted", "loss_spans").repartition(
        "conv_id").sortWithinPartitions("conv_id", "part", "piece").mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest_batch(states: list[list], names: list[str]) -> pa.RecordBatch:
    rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in state] for state in states]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in enumerate(kinds)], names=names)
