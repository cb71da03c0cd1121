"""Chat formatting: rebuild conversations from their event log, then render them for training.

A log holds streamed text deltas, edits and regenerations. Sorted by sequence,
they fold into final messages:

* ``delta`` adds text to its message
* ``edit`` replaces the text that its message has so far
* ``regenerate`` drops its message and all later ones so far, and starts it anew

Each message is rendered as one row, so a very long conversation never has to fit
into one task's memory. Control strings inside texts get a backslash after their
``<``, which ``unescape`` takes back, so a text can't open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: str | Column) -> Column:
    """``text`` without control strings: every ``<|`` becomes ``<\\|``, and one already escaped gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): the final messages of an event log.

    ``events`` has conv_id, sequence, message (its place in the conversation),
    kind, role and text. Null text counts as empty, a null or unknown kind as
    ``delta``. The role is that of the message's first surviving event. Events
    with equal sequence apply in the order of their kind and text.
    """
    # Newest first, so that what comes later is a running frame and a long conversation takes time in proportion.
    newest = [F.desc(name) for name in ("sequence", "kind", "text")]
    later = W.partitionBy("conv_id").orderBy(*newest).rowsBetween(W.unboundedPreceding, -1)
    later_here = W.partitionBy("conv_id", "message").orderBy(*newest).rowsBetween(W.unboundedPreceding, -1)
    dropped_from = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(later)
    replaced = F.max(F.when(F.col("kind") == "edit", 1)).over(later_here)
    kept = (
        events.select("conv_id", "sequence", "message", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("replaced", replaced)
        .withColumn("dropped_from", dropped_from)
        .filter(F.col("replaced").isNull() & (F.col("dropped_from").isNull() | (F.col("message") < F.col("dropped_from"))))
    )
    parts = F.sort_array(F.collect_list(F.struct("sequence", "kind", "text", "role")))
    return kept.groupBy("conv_id", "message").agg(parts.alias("parts")).select(
        "conv_id",
        "message",
        F.coalesce(F.element_at("parts.role", 1), F.lit("")).alias("role"),
        F.array_join("parts.text", "").alias("text"),
    )


def rendered(finals: DataFrame) -> DataFrame:
    """(conv_id, message, formatted, loss_start, loss_end) for each final message.

    A conversation's training text is its ``formatted`` rows in order of
    ``message``. The loss mask covers the characters from ``loss_start`` up to
    ``loss_end`` of a row: the whole text of an assistant message, nothing of
    others. A line break in a role is written as ``%0A`` and ``%`` as ``%25``.
    """
    role = escape(F.replace(F.replace("role", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    begin = F.char_length("head").cast("long")
    learned = F.col("role") == LEARNED_ROLE
    return finals.select("conv_id", "message", "role", head.alias("head"), escape("text").alias("body")).select(
        "conv_id",
        "message",
        F.concat("head", "body", F.lit(END + "\n")).alias("formatted"),
        begin.alias("loss_start"),
        F.when(learned, begin + F.char_length("body")).otherwise(begin).alias("loss_end"),
    )


READ_BACK = T.StructType(
    [
        T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType()),
    ]
)


class _Reader:
    """Digests of one conversation, fed with its rendered messages in order."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, loss_start: int, loss_end: int) -> None:
        role, text = formatted[len(START) : -len(END) - 1].split("\n", 1)
        role = unescape(role).replace("%0A", "\n").replace("%25", "%")
        learned = unescape(formatted[loss_start:loss_end])
        self.all.update(f"{role}\n{unescape(text)}\n".encode())
        self.loss.update(learned.encode())
        self.turns, self.loss_chars, self.chars = self.turns + 1, self.loss_chars + len(learned), self.chars + len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(lines: DataFrame) -> DataFrame:
    """One row per conversation, parsed from its rendered messages: counts, and digests of all turns and of the learned text.

    Messages are streamed in order through running digests, so memory doesn't
    depend on a conversation's length.
    """
    schema = T.StructType([lines.schema["conv_id"], *READ_BACK])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[] for _ in schema]
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

        now, kind = None, None
        for batch in batches:
            kind, done = batch.column("conv_id").type, []
            for conv_id, *line in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if now is None or conv_id != now.conv_id:
                    done += [now.row()] if now else []
                    now = _Reader(conv_id)
                now.read(*line)
            yield batch_of(done)
        if now:
            yield batch_of([now.row()])

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "message").mapInArrow(read, schema)
