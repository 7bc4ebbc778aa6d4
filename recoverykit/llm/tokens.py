"""Fast encoding of whole texts with a byte-level BPE tokenizer file.

A byte-level BPE splits a text into pieces before it merges bytes, and a
single space between two visible characters always starts a new piece.  Text
can therefore be cut at such spaces and each part encoded by itself; parts
recur so often that most are found in a cache.  New parts are
encoded with the same vocabulary by tiktoken, which needs a third of the time
for a short text, unless they hold control characters or marks.  The ids are the same as those of encoding the whole text at
once.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE splits a text before merging.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ADJACENT_SPACE = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def default_tokenizer_path() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _printable_encoder(tokenizer):
    """A function that encodes printable text like the tokenizer, or None if it has no equal.

    It has one if the tokenizer splits texts by the byte-level pattern and
    numbers its merges in their order.
    """
    import tiktoken
    found = json.loads(tokenizer.to_str())
    model, split = found["model"], found["pre_tokenizer"] or {}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
    numbered = [model["vocab"].get(m.replace(" ", "")) for m in merges]
    if (found["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex") or numbered != list(range(256, 256 + len(merges)))
            or any("<|" not in t["content"] for t in found["added_tokens"])):
        return None
    # Byte-level vocabularies write visible Latin-1 characters as themselves and other bytes from U+0100 on.
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    added = {t["content"] for t in found["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if token not in added}
    return tiktoken.Encoding("printable", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class _Parts(dict):
    """Encoded parts by text, each as little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer, encode_printable, before: str, limit: int):
        super().__init__()
        self._tokenizer, self._encode_printable, self._before, self._limit = tokenizer, encode_printable, before, limit

    def __missing__(self, part: str) -> bytes:
        # Marks of added tokens all hold a "<|" and are left to the tokenizer.
        if self._encode_printable and part.isprintable() and "<|" not in part:
            ids = self._encode_printable(self._before + part)
        else:
            ids = self._tokenizer.encode(self._before + part, add_special_tokens=False).ids
        packed = np.asarray(ids, dtype="<u4").tobytes()
        # Frequent parts turn up early, so a full cache keeps what it has.
        if len(part) <= 64 and len(self) < self._limit:
            self[part] = packed
        return packed


class TextEncoder:
    """Encodes texts to packed token ids; keeps at most ``cache_size`` short parts."""

    def __init__(self, path: str, cache_size: int = 500_000):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        encode_printable = _printable_encoder(tokenizer)
        self._first = _Parts(tokenizer, encode_printable, "", cache_size // 10)
        self._later = _Parts(tokenizer, encode_printable, " ", cache_size)

    def encode(self, text: str | None) -> bytes:
        """Token ids of the text as little-endian unsigned 32-bit integers; null is empty."""
        if not text:
            return b""
        if text[0].isspace() or text[-1].isspace() or _ADJACENT_SPACE.search(text):
            parts = _LONE_SPACE.split(text)
        else:
            parts = text.split(" ")
        return self._first[parts[0]] + b"".join(map(self._later.__getitem__, parts[1:]))

    def count(self, text: str | None) -> int:
        return len(self.encode(text)) // 4


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
