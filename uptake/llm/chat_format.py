r"""Formats conversations as training text with a loss mask, column by column.

A turn reads ``### role: text</turn>`` and a line break. Inside texts and roles a backslash marks
what would otherwise read as the template: it stands before each backslash and after the first
character of each ``### `` and ``</turn>``. Taking these backslashes out gives the text back.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, COLON, END = b"### ", b": ", b"</turn>\n"
CONTROLS = (b"### ", b"</turn>")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each value starts; the last entry is the end."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    column = pa.concat_arrays([column])  # drops an offset into a larger buffer
    starts = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def _escape(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    marked = data == ord("\\")
    for control in CONTROLS:
        if len(data) < len(control):
            continue
        at = np.flatnonzero(data[:len(data) - len(control) + 1] == control[0])
        for i, byte in enumerate(control[1:], 1):
            at = at[data[at + i] == byte]
        inside = np.searchsorted(starts, at, "right") == np.searchsorted(starts, at + len(control) - 1, "right")
        marked[at[inside] + 1] = True
    before = np.concatenate([[0], np.cumsum(marked)])
    out = np.full(len(data) + before[-1], ord("\\"), np.uint8)
    out[np.arange(len(data)) + before[1:]] = data
    return out, starts + before[starts]


def _assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer: the buffer, where each turn starts, and where its text starts and ends."""
    escaped = pc.fill_null(roles, "")
    for mark in "\\:#</":
        escaped = pc.replace_substring(escaped, mark, "\\" + mark)
    (role, role_at), (text, text_at) = _bytes(escaped), _escape(*_bytes(texts))
    n = len(texts)
    lengths = np.empty((n, 5), np.int64)
    lengths[:, 0::2] = [len(HEAD), len(COLON), len(END)]
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(lengths).reshape(n, 5)
    begins = ends - lengths
    buffer = pa.allocate_buffer(int(ends[-1, -1]) if n else 0)
    out = np.frombuffer(buffer, np.uint8)
    for column, fixed in ((0, HEAD), (2, COLON), (4, END)):
        out[begins[:, column, None] + np.arange(len(fixed))] = np.frombuffer(fixed, np.uint8)
    for column, data, at in ((1, role, role_at), (3, text, text_at)):
        out[np.repeat(begins[:, column] - at[:-1], lengths[:, column]) + np.arange(len(data))] = data
    return buffer, np.append(begins[:, 0], len(buffer)), begins[:, 3], ends[:, 3]


def format_conversations(rows: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Turns (conv_id, turn, role, text) as formatted conversations: conv_id, part, text, loss_from, loss_to.

    Turns follow their number, repeated rows stay, null roles and texts count as empty. The loss
    mask lists the byte ranges of all texts of ``learn_from``. A conversation longer than an Arrow
    batch goes on in further parts, so none has to fit in memory; nearly all have part 0 alone.
    """
    def assemble(batches):
        last, part = (), 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            buffer, turns, texts, ends = _assemble(batch.column(1), batch.column(2))
            firsts = np.array([i for i, x in enumerate(ids) if not i or x != ids[i - 1]], np.int64)
            part = part + 1 if (ids[0],) == last else 0
            parts = np.zeros(len(firsts), np.int32)
            parts[0] = part
            part, last = (part if len(firsts) == 1 else 0), (ids[-1],)
            learnt = np.flatnonzero(np.array(pc.equal(pc.fill_null(batch.column(1), ""), learn_from)))
            own = np.searchsorted(firsts, learnt, "right") - 1
            lists = pa.array(np.searchsorted(learnt, np.append(firsts, len(ids))).astype(np.int32))
            bounds = [pa.ListArray.from_arrays(lists, pa.array(x[learnt] - turns[firsts][own])) for x in (texts, ends)]
            starts = pa.py_buffer(turns[np.append(firsts, len(ids))].astype(np.int64).tobytes())
            text = pa.LargeStringArray.from_buffers(len(firsts), starts, buffer).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in firsts], batch.column(0).type), pa.array(parts), text, *bounds],
                ["conv_id", "part", "text", "loss_from", "loss_to"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        assemble, f"conv_id {kind}, part int, text string, loss_from array<long>, loss_to array<long>")


def plain(text: str) -> str:
    """``text`` without its escapes."""
    return _ESCAPED.sub(r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns, at = [], 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((plain(turn[1]), plain(turn[2])))
        at = turn.end()
    return turns


def conversation_checksums(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: conv_id, n_turns, turns_sha256 (role, line break, text,
    line break per turn), loss_chars and loss_sha256 (all text under the mask), formatted_chars."""
    def digests(batches):
        key, state = (), None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (row["conv_id"],) != key:
                    if key:
                        found.append((*key, *closed(state)))
                    key, state = (row["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns, raw = read_turns(row["text"]), row["text"].encode()
                state[0] += len(turns)
                state[1].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                learnt = "".join(plain(raw[a:b].decode()) for a, b in zip(row["loss_from"], row["loss_to"]))
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(row["text"])
            if found:
                yield rows(found)
        if key:
            yield rows([(*key, *closed(state))])

    def closed(state):
        return state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(list(x)) if i else pa.array(list(x), pa.int64())
                                           for i, x in enumerate(zip(*found))], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = formatted.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id") \
        .sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
