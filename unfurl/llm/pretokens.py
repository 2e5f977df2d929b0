"""Whole texts as runs of pre-tokens, so that every different pre-token is encoded once per worker.

``ByteLevel`` reads a byte-level tokenizer (a ``.json`` file), ``Segments`` a sentencepiece model. A text's
ids are the ids of its pre-tokens in order.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array

import numpy as np
import regex

CACHED_PIECES = 500_000  # kept in memory per worker; then the cache starts anew
CACHED_LENGTH = 200  # longer pre-tokens are encoded each time
UNFAITHFUL = -1  # the id of a pre-token whose tokens do not spell it

_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
_UNICODE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SEGMENT = re.compile(" *[^ ]+| +")
_shared: dict[tuple, object] = {}


def read_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from ``folder`` or else from ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def shared(kind: type, *arguments):
    """This worker's tokenizer of these arguments; its cache lasts over tasks."""
    key = kind, *map(hash, arguments)
    if key not in _shared:
        _shared[key] = kind(*arguments)
    return _shared[key]


class _Pieces(dict):
    """Pre-tokens and their ids as bytes of 32-bit numbers."""

    def split(self, text: str) -> list[str]:
        """The text's pre-tokens; joined they are the text."""
        raise NotImplementedError

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one pre-token."""
        raise NotImplementedError

    def __missing__(self, piece: str) -> bytes:
        found = self.encode_piece(piece)
        if b"".join([self.spelled[x] for x in found]) != piece.encode():
            found = [UNFAITHFUL]
        ids = array("i", found).tobytes()
        if len(piece) <= CACHED_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; ``UNFAITHFUL`` marks places where the tokens do not spell the text."""
        if len(self) > CACHED_PIECES:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.int32)


def _byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable Latin-1 characters stand for
    themselves, the other bytes, in order, for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


class ByteLevel(_Pieces):
    """A byte-level tokenizer. Special strings inside texts are special tokens, or plain text if asked for."""

    def __init__(self, definition: bytes, plain: bool = False):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.encode_special_tokens = plain
        specials = [] if plain else [x["content"] for x in json.loads(definition)["added_tokens"]]
        self._specials = specials
        self._special = re.compile("(" + "|".join(map(re.escape, specials)) + ")")
        letters = _byte_of_letter()
        self.spelled = {i: bytes(letters[x] for x in token) if set(token) <= letters.keys() else token.encode()
                        for token, i in self._tokenizer.get_vocab(with_added_tokens=True).items()}

    def _plain(self, text: str) -> list[str]:
        if text.isascii():
            return _ASCII.findall(text)
        if any(unicodedata.category(x) == "Cn" for x in set(text)):  # newer than the tokenizer's tables may be
            return [text[start:end] for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return _UNICODE.findall(text)

    def split(self, text: str) -> list[str]:
        """Pre-tokens; a special string is one of its own."""
        if not any(x in text for x in self._specials):
            return self._plain(text)
        parts = self._special.split(text)
        return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else self._plain(part))]

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one pre-token."""
        return self._tokenizer.encode(piece, add_special_tokens=False).ids


class Segments(_Pieces):
    """A sentencepiece model that puts a space before the text. Takes the text with that space.

    Its pieces hold spaces only in front, so a text can be cut before every run of spaces.
    """

    def __init__(self, model: bytes):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("▁" in x.lstrip("▁") for x in names):
            raise ValueError("pieces with inner spaces cannot be encoded apart")
        self.spelled = [bytes([int(x[3:5], 16)]) if self._model.is_byte(i) else x.replace("▁", " ").encode()
                        for i, x in enumerate(names)]
        self._space = self._model.piece_to_id("▁")

    def split(self, text: str) -> list[str]:
        """Runs of spaces with what follows them."""
        return _SEGMENT.findall(text)

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one segment; the model itself adds the first space."""
        return [self._space] if piece == " " else self._model.encode(piece[1:], num_threads=1)
