"""Chat transcripts from event logs, rendered for training.

A log holds the events of many conversations: whole messages, streamed pieces,
edits, and regenerations that discard an answer.  It is partitioned by
conversation and sorted by sequence number; each conversation's events are then
folded into its final messages, one at a time, and written in a template:

    <|im_start|>role
    text<|im_end|>

A control string starts with ``<|``.  Where a text holds ``<``, any backslashes
and ``|``, one backslash is added before the ``|``, so texts can never close a
turn or open one, and reading takes the backslash away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"       # its texts are under the loss mask
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line without control strings; plain names stay as they are."""
    return re.sub(r"[\\|\n]", lambda m: "\\n" if m[0] == "\n" else "\\" + m[0], role)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def fold(events: Iterator[tuple[str | None, int | None, str | None, str | None]]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` messages from ``(event, message, role, text)`` in order.

    ``message`` is the number of the message that an event changes, the last one if null:
    ``delta`` appends to it, ``edit`` replaces its text, ``regenerate`` empties it and
    removes all later messages.  Any other event adds a message.  Changes to messages
    that do not exist are ignored, except that a first ``delta`` starts one.
    """
    messages: list[tuple[str, list[str]]] = []
    for event, number, role, text in events:
        at = len(messages) - 1 if number is None else number
        known = 0 <= at < len(messages)
        if event == "delta" and known:
            messages[at][1].append(text or "")
        elif event == "edit":
            if known:
                messages[at][1][:] = [text or ""]
        elif event == "regenerate":
            if known:
                messages[at][1].clear()
                del messages[at + 1:]
        else:
            messages.append((role or "", [text or ""]))
    return [(role, "".join(parts)) for role, parts in messages]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted conversation, and where texts under the loss mask start and end in it."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in messages:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == LEARNT_ROLE:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), starts, ends


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages that ``render`` wrote."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_starts, loss_ends`` of each conversation.

    ``events``: ``conv_id, seq, event, message, role, text``.  Null texts and roles are
    empty.  Events with equal ``seq`` are taken in order of role and text, those without
    one come first, and repeated rows count as often as they occur.  A partition holds
    one conversation in memory at a time.
    """
    ordered = (events.select(F.col("conv_id").cast("long").alias("conv_id"), "seq", "event",
                             F.col("message").cast("long").alias("message"), "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text")
               .select("conv_id", "event", "message", "role", "text"))

    def run(batches):
        current, log, out = None, [], []

        def packed() -> pa.RecordBatch:
            ids, texts, starts, ends = zip(*out)
            spans = pa.list_(pa.int64())
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts), pa.array(starts, spans), pa.array(ends, spans)],
                names=["conv_id", "formatted", "loss_starts", "loss_ends"])

        for batch in batches:
            for conv, *event in zip(*(c.to_pylist() for c in batch.columns)):
                if log and conv != current:
                    out.append((current, *render(fold(iter(log)))))
                    log = []
                    if len(out) >= 500:
                        yield packed()
                current = conv
                log.append(event)
        if log:
            out.append((current, *render(fold(iter(log)))))
        if out:
            yield packed()

    return ordered.mapInArrow(run, "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Check sums of what a reader gets from formatted conversations, to compare with their source.

    ``conv_id, n_turns, turns_sha256`` (role, line end, text, line end of every turn),
    ``loss_chars, loss_sha256`` (the texts under the loss mask, one after the other) and
    ``formatted_chars``.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for conv, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
                turns = parse(text)
                learnt = "".join(unescape(text[a:b]) for a, b in zip(starts, ends))
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append({"conv_id": conv, "n_turns": len(turns),
                             "turns_sha256": hashlib.sha256(said.encode()).hexdigest(), "loss_chars": len(learnt),
                             "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(), "formatted_chars": len(text)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.select("conv_id", "formatted", "loss_starts", "loss_ends").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
