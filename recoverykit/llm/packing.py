"""Packing of tokenised documents into fixed windows of several lengths.

Every document's tokens are followed by one end token.  Whole windows of the
longest length are cut off first; what is left of a document goes to the
shortest tier of windows that holds it.  Each tier is packed from its longest
pieces down, gaps in longer windows are filled with pieces of shorter tiers,
and a last gap takes the head of one more piece, whose tail is packed anew.
Windows thus come out full.  Only the very last tokens of a task are split
into ever shorter windows, and at most one window a task is padded.
Sequences are dealt into step groups: the sequences of one group have one
window length, and all full groups hold the same number of tokens.

Every task packs the documents it reads as a stream, so nothing is shuffled
and a task holds one buffer of pieces at a time.  The sequences of a buffer are
numbered by the place of their longest piece's document, so their order follows
that of the documents, and a document is at most about one buffer off its place.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from recoverykit.llm.tokens import default_tokenizer_path, encoder

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 16 * 2048
END_ID = 1
_ID_BYTES = 4
_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"]


class _Packer:
    """Packs pieces ``(length, doc_id, start, ids, doc_tokens, place)`` and gathers output rows."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens = sorted(tiers, reverse=True), step_tokens
        self.next_sequence = self.next_group = first_id
        self.groups: dict[int, tuple[int, int]] = {}  # by window: group id, sequences it still takes
        self.pieces: list[tuple] = []
        self.sequences: list[tuple[int, list[tuple]]] = []  # window and pieces, not yet numbered
        self.buffered = self.places = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, longest = len(ids) // _ID_BYTES, self.tiers[0]
        whole = total - total % longest
        for start in range(0, whole, longest):
            part = ids[start * _ID_BYTES:(start + longest) * _ID_BYTES]
            self.sequences.append((longest, [self._piece(doc_id, start, part, total, self.places)]))
        if total > whole:
            self.pieces.append(self._piece(doc_id, whole, ids[whole * _ID_BYTES:], total, self.places))
        self.buffered += total
        self.places += 1

    @staticmethod
    def _piece(doc_id, start: int, ids: bytes, total: int, place: int) -> tuple:
        return len(ids) // _ID_BYTES, doc_id, start, ids, total, place

    def _cut(self, piece: tuple, length: int) -> tuple[tuple, tuple]:
        _, doc_id, start, ids, total, place = piece
        return (self._piece(doc_id, start, ids[:length * _ID_BYTES], total, place),
                self._piece(doc_id, start + length, ids[length * _ID_BYTES:], total, place))

    def _number(self, window: int, pieces: list[tuple]) -> None:
        group, room = self.groups.get(window, (0, 0))
        if not room:
            group, room = self.next_group, max(1, self.step_tokens // window)
            self.next_group += 1
        self.groups[window] = group, room - 1
        offset = 0
        for length, doc_id, start, ids, total, _ in pieces:
            self.rows.append((doc_id, start, length, ids, total, self.next_sequence, offset, window, group))
            offset += length
        self.next_sequence += 1

    def pack(self, last: bool = False) -> None:
        """Packs the buffer; pieces that do not fill a window wait for more unless ``last``."""
        size = lambda piece: piece[0]
        waiting = sorted(self.pieces, key=size)
        self.pieces = []
        while waiting:
            chosen = [waiting.pop()]
            window = min(t for t in self.tiers if t >= chosen[0][0])
            gap = window - chosen[0][0]
            while gap and waiting:
                fits = bisect.bisect_right(waiting, gap, key=size)
                if fits:
                    chosen.append(waiting.pop(fits - 1))
                else:
                    head, tail = self._cut(waiting.pop(0), gap)
                    chosen.append(head)
                    bisect.insort(waiting, tail, key=size)
                gap -= chosen[-1][0]
            if not gap:
                self.sequences.append((window, chosen))
            elif last:
                self._emit_rest(chosen)
            else:
                self.pieces = chosen
        self.buffered = sum(map(size, self.pieces))
        for window, pieces in sorted(self.sequences, key=lambda s: max(s[1], key=size)[-1]):
            self._number(window, pieces)
        self.sequences = []

    def _emit_rest(self, pieces: list[tuple]) -> None:
        """The last, short window as full windows of shorter tiers and one padded window."""
        left = sum(p[0] for p in pieces)
        for window in self.tiers:
            while left >= window or (window == self.tiers[-1] and left):
                take, chosen = min(window, left), []
                left -= take
                while take:
                    head, tail = self._cut(pieces.pop(0), take)
                    chosen.append(head)
                    take -= head[0]
                    if tail[0]:
                        pieces.insert(0, tail)
                self.sequences.append((window, chosen))

    def take_rows(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=_COLUMNS)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, buffer_tokens: int = 1 << 19) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in a packed sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers.  ``window`` is the length of the sequence; every sequence fills
    it but for at most one a task.  A null text counts as empty and gives a
    document of one end token.  Repeated rows and null ids are packed like any
    others; columns besides ``doc_id`` and ``text`` are ignored.
    """
    path = tokenizer_path or default_tokenizer_path()
    end = END_ID.to_bytes(_ID_BYTES, "little")
    docs = docs.select("doc_id", "text")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        packer = _Packer(tiers, step_tokens, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                packer.add(None if pd.isna(doc_id) else doc_id, encode(text) + end)
                if packer.buffered >= buffer_tokens:
                    packer.pack()
                if len(packer.rows) >= 4096:
                    yield packer.take_rows()
        packer.pack(last=True)
        yield packer.take_rows()

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("window", T.IntegerType()),
        T.StructField("step_group", T.LongType())])
    return docs.mapInPandas(pack, schema)
