"""Whole texts to token ids, each distinct word encoded once per worker.

A byte-level BPE with the usual split pattern never merges across a space
that follows a non-space character. So a text can be cut there, and the ids
of the pieces, joined, are the ids of the text. Words repeat, so most pieces
come from a cache.
"""

from __future__ import annotations

import gc
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import regex
from tokenizers import Tokenizer

_CUT = re.compile(r"(?<=\S) ")
_UNSAFE = re.compile(r"\s ")
_LONG = 64

#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = regex.compile(SPLIT_PATTERN)


def cut_text(text: str) -> tuple[str, list[str]]:
    """The text up to the first safe cut, then the pieces after each cut,
    every one without the space that begins it."""
    head, *rest = _CUT.split(text) if _UNSAFE.search(text) else text.split(" ")
    if rest and not head:  # the text begins with a space
        head, rest = " " + rest[0], rest[1:]
    return head, rest


def _byte_alphabet() -> dict[int, int]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters
    stand for themselves, the others for the characters from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


_ALPHABET = _byte_alphabet()


@contextmanager
def paused_collection() -> Iterator[None]:
    """No garbage collection inside: encoding makes nothing that refers to
    itself, and scanning the caches takes a fifth of the time."""
    collecting = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if collecting:
            gc.enable()


class _Recent(dict):
    """What ``find`` says of a key, remembered for keys used of late.

    When half of ``limit`` is new, the half before it is forgotten, so frequent
    keys stay however many rare ones pass through.
    """

    def __init__(self, find: Callable[[str], bytes], limit: int):
        super().__init__()
        self.find, self.half, self.older = find, limit // 2, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(key) <= _LONG:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Token ids of whole texts by a ``tokenizers`` file, as packed integers.

    ``cache`` bounds the number of pieces remembered, and so the memory.
    """

    def __init__(self, tokenizer_json: str, cache: int = 600_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._words = _Recent(self._one_word, cache // 4)
        self._heads = _Recent(self._piece, cache // 8)
        self._pieces = _Recent(lambda piece: self._piece(" " + piece), cache)

    def _one_word(self, word: str) -> bytes:
        """Ids of text that the split pattern leaves whole."""
        if word.isascii() and word.isprintable():
            written = word.replace(" ", chr(_ALPHABET[32]))
        else:
            written = word.encode().decode("latin-1").translate(_ALPHABET)
        return _packed([t.id for t in self._model.tokenize(written)])

    def _piece(self, piece: str) -> bytes:
        if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
            return self._one_word(piece)
        if len(piece) > _LONG:
            return _packed(self._tokenizer.encode(piece, add_special_tokens=False).ids)
        return b"".join([
            self._pieces[word[1:]] if word[0] == " " and word[1:].isalpha() else self._words[word]
            for word in _WORDS.findall(piece)
        ])

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` (null counts as empty), 4 bytes each."""
        head, rest = cut_text(text or "")
        with paused_collection():
            return self._heads[head] + b"".join(map(self._pieces.__getitem__, rest))


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_json: str) -> TextEncoder:
    """This worker's encoder for the tokenizer, built once."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = TextEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or else the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def read_text(path: str) -> str:
    """A vocabulary file of a few megabytes, read where the job is planned
    and sent to the workers with the code that uses it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def texts_of(column: Iterable) -> list[str]:
    """Arrow strings as Python strings, null as empty."""
    return [x or "" for x in column.to_pylist()]
