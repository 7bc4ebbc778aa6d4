"""Chat conversations as training windows of a token budget.

A window holds whole turns: a running sum of turn tokens decides where one
window ends and the next begins.  Every later window starts with the
conversation's system turn and a few of the turns just before it, so that
replies keep their context.  Only assistant texts count towards the loss, and
each of them once: in repeated turns they are masked.

A turn reads ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
Strings in a text that look like such marks get a backslash after the ``<``
(one more if they have some), which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from recoverykit.llm.tokens import default_tokenizer_path, encoder

START, END = "<|im_start|>", "<|im_end|>\n"
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED_MARK = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_LINE_ESCAPE = re.compile(r"\\(.)")


def escape_text(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape_text(text: str) -> str:
    return _ESCAPED_MARK.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    """A role takes one line, so line breaks in it are written as ``\\n``."""
    return escape_text(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return _LINE_ESCAPE.sub(lambda m: "\n" if m[1] == "n" else m[1], unescape_text(role))


class _Writer:
    """Writes one conversation's turns, in order, as windows."""

    def __init__(self, conv_id, budget: int, history_turns: int, history_tokens: int):
        self.conv_id, self.budget = conv_id, budget
        self.history_tokens, self.recent = history_tokens, deque(maxlen=history_turns)
        self.system: tuple | None = None
        self.window = self.turns = 0
        self._open([])

    def _open(self, repeated: list[tuple]) -> None:
        self.parts: list[str] = []
        self.loss: list[dict] = []
        self.tokens = self.chars = self.new_turns = 0
        self.repeated = len(repeated)
        for head, text, tokens, _ in repeated:
            self._write(head, text, tokens)

    def _write(self, head: str, text: str, tokens: int) -> None:
        self.parts += (head, text, END)
        self.chars += len(head) + len(text) + len(END)
        self.tokens += tokens

    def add(self, role: str, text: str, count) -> Iterator[tuple]:
        head, body = f"{START}{_escape_role(role)}\n", escape_text(text)
        turn = head, body, count(head + body + END), self.turns
        if self.new_turns and self.tokens + turn[2] > self.budget:
            yield self.close()
            self._open(self._context(self.budget - turn[2]))
        if role == "assistant":
            start = self.chars + len(head)
            self.loss.append({"start": start, "end": start + len(body)})
        self._write(*turn[:3])
        self.new_turns += 1
        if self.turns == 0 and role == "system":
            self.system = turn
        self.turns += 1
        self.recent.append(turn if turn[2] <= self.history_tokens else None)

    def _context(self, room: int) -> list[tuple]:
        """The system turn and the latest turns that fit beside the next turn."""
        kept = []
        if self.system and self.system[2] <= room:
            kept, room = [self.system], room - self.system[2]
        room, history = min(room, self.history_tokens), []
        for turn in reversed(self.recent):
            if turn is None or turn[2] > room or turn is self.system:
                break
            history.append(turn)
            room -= turn[2]
        return kept + history[::-1]

    def close(self) -> tuple:
        row = (self.conv_id, self.window, "".join(self.parts), self.loss, self.repeated, self.new_turns, self.tokens)
        self.window += 1
        return row


_WINDOW = ["conv_id", "window", "text", "loss_spans", "repeated_turns", "new_turns", "tokens"]


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Rows with the conversation id first and a flag whether it differs from the row before."""
    before, first = None, True
    for batch in batches:
        for conv_id, *rest in zip(*(batch[c].astype(object) for c in batch.columns)):
            conv_id = None if pd.isna(conv_id) else conv_id
            yield first or conv_id != before, conv_id, *rest
            before, first = conv_id, False


def format_windows(turns: DataFrame, tokenizer_path: str | None = None, budget: int = 2048,
                   history_turns: int = 4, history_tokens: int = 512) -> DataFrame:
    """The windows of every conversation, from rows ``conv_id, turn, role, text``.

    Turns are taken in the order of ``turn`` (then role and text, for equal
    numbers); repeated rows are turns of their own.  Null roles and texts
    count as empty, and rows without a ``conv_id`` form one conversation.  A
    turn over the budget gets a window without history and stays whole.
    ``loss_spans`` holds the code-point positions in ``text`` that count
    towards the loss.  A conversation streams through one task turn by turn;
    only the current window and its history are held.
    """
    path = tokenizer_path or default_tokenizer_path()
    turns = turns.select("conv_id", "turn", "role", "text")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, writer, rows, chars = encoder(path).count, None, [], 0
        for new, conv_id, _, role, text in _conversations(batches):
            if new:
                if writer:
                    rows.append(writer.close())
                writer = _Writer(conv_id, budget, history_turns, history_tokens)
            rows += writer.add(role or "", text or "", count)
            chars += len(text or "")
            if chars > 4_000_000:
                yield pd.DataFrame(rows, columns=_WINDOW)
                rows, chars = [], 0
        if writer:
            rows.append(writer.close())
        yield pd.DataFrame(rows, columns=_WINDOW)

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("window", T.LongType()),
        T.StructField("text", T.StringType()), T.StructField("loss_spans", T.ArrayType(span)),
        T.StructField("repeated_turns", T.LongType()), T.StructField("new_turns", T.LongType()),
        T.StructField("tokens", T.LongType())])
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(write, schema))


def read_turns(text: str, repeated: int = 0) -> list[tuple[str, str]]:
    """(role, text) of a window's turns, without the first ``repeated`` ones."""
    return [(_unescape_role(role), unescape_text(body)) for role, body in _TURN.findall(text)[repeated:]]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Reads windows back: per conversation its turns and loss texts, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn once, in order; ``loss_sha256`` covers the texts under the loss mask.
    """
    windows = windows.select("conv_id", "window", "text", "loss_spans", "repeated_turns")
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, state = [], None
        finish = lambda s: (s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5])
        for new, conv_id, _, text, spans, repeated in _conversations(batches):
            if new:
                if state:
                    rows.append(finish(state))
                state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, body in read_turns(text, repeated):
                state[1] += 1
                state[2].update(f"{role}\n{body}\n".encode())
            for span in spans:
                body = unescape_text(text[span["start"]:span["end"]])
                state[3] += len(body)
                state[4].update(body.encode())
            state[5] += len(text)
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if state:
            rows.append(finish(state))
        yield pd.DataFrame(rows, columns=columns)

    schema = T.StructType([
        T.StructField("conv_id", windows.schema["conv_id"].dataType), T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInPandas(read, schema)
