"""Chat formatting through a template that is used as a black box.

A template is any function from a list of (role, text) turns to one string.
Each turn is rendered together with the turns before it; what the output gains
over the previous one is the turn's span.  Rendering the last turn with two
different one-letter texts shows where its own text lies inside the span, which
gives the loss mask.  An output that does not continue the previous one means
that the template rewrites history, and the turn is marked.

A template sees the whole conversation up to the turn, so the work grows with
the square of its length, and one conversation is held in memory.  A template
marked with `turn_by_turn` formats each turn by itself; it is only shown that
turn, and no conversation is held in memory as a whole.

A conversation leaves as one row per turn, in order; its formatted text is the
concatenation of `piece`.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

#: Roles whose text the model learns to write.
LEARNED_ROLES = ("assistant",)

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
#: What a text must not hold in the formatted output, so that it can't pass for control strings.
CONTROL = re.compile(r"([<\[])(\\*)(\|im_(?:start|body|end)\|>|\|endoftext\|>|/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|im_(?:start|body|end)\|>|\|endoftext\|>|/?s>|/?INST\])")

FORMATTED = ("conv_id long, turn long, role string, piece string, start long, "
             "text_start int, text_end int, learned boolean, rewrites_history boolean")


def escape(text: str) -> str:
    """Break control strings with a backslash; `unescape` restores any text exactly."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def turn_by_turn(template: Template) -> Template:
    """Declare that the template's output for several turns is that for each turn alone, joined."""
    template.turn_by_turn = True
    return template


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The default template: every turn between markers, texts escaped."""
    return "".join(f"{START}{escape(role)}{BODY}{escape(text)}{END}" for role, text in turns)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a text formatted by `marked_turns`."""
    turns = [t.removeprefix(START).split(BODY) for t in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def render_turns(turns: Iterator[tuple[str, str]], template: Template = marked_turns) -> Iterator[tuple[str, int, int, bool]]:
    """For each turn: its piece of the output, where its text lies in the piece, and whether history was rewritten."""
    alone = getattr(template, "turn_by_turn", False)
    shown: list[tuple[str, str]] = []
    before = ""
    for role, text in turns:
        now = template([*shown, (role, text)])
        one, other = (template([*shown, (role, letter)]) for letter in "ab")
        kept = len(before) if now.startswith(before) else len(os.path.commonprefix([before, now]))
        head = len(os.path.commonprefix([one, other]))
        tail = len(one) - head - 1
        text_start = min(max(head - kept, 0), len(now) - kept)
        yield now[kept:], text_start, max(len(now) - tail - kept, text_start), kept < len(before)
        if not alone:
            shown.append((role, text))
            before = now


def format_conversations(turns: DataFrame, template: Template = marked_turns,
                         learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """Format conversations given as rows of conv_id, turn, role and text.

    Rows are taken by turn; those with equal turn numbers by role and text, and
    a null turn comes first.  Null roles and texts count as empty, repeated
    rows stay.  Other columns are ignored.  `start` is the place of the piece in
    the conversation's output; `text_start` and `text_end` are places in the
    piece.  The partitions of the result hold whole conversations, in order.
    """
    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                            F.coalesce(F.col("role"), F.lit("")).alias("role"),
                            F.coalesce(F.col("text"), F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, renderer, feed, start = object(), None, [], 0
        for batch in batches:
            out = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if renderer is None or conv_id != conversation:
                    conversation, start, feed = conv_id, 0, []
                    renderer = render_turns(iter(lambda f=feed: f.pop(), None), template)
                feed.append((role, text))
                piece, low, high, rewrites = next(renderer)
                out.append((conv_id, turn, role, piece, start, low, high, role in learned_roles, rewrites))
                start += len(piece)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_()]
            columns = zip(*out) if out else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [f.split()[0] for f in FORMATTED.split(", ")])

    return ordered.mapInArrow(formatted, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the output of `format_conversations`.

    `turns_sha256` covers role and text of every turn, each ended by a line
    feed; `loss_sha256` and `loss_chars` cover the unescaped text under the loss mask.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, done = None, []

        def finished(row):
            return [*row[:2], row[2].hexdigest(), row[3], row[4].hexdigest(), row[5]]

        for batch in batches:
            read = (batch.column(c).to_pylist() for c in ("conv_id", "piece", "text_start", "text_end", "learned"))
            for conv_id, piece, low, high, learned in zip(*read):
                if current is None or current[0] != conv_id:
                    if current:
                        done.append(finished(current))
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(piece):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                if learned:
                    text = unescape(piece[low:high])
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += len(piece)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done])
                done = []
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(names, finished(current)))])

    return formatted.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
