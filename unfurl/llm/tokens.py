"""Token ids of whole texts, with each different word encoded once per worker."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 600_000  # kept in memory per worker; then the cache starts anew

_ENDING = re.compile(r"(\w+)([!-&(-/:-@\[-^`{-~]+)")  # ASCII punctuation but for the apostrophe
_tokenizers: dict[int, WordTokenizer] = {}


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition, read from ``folder`` or else from ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class _ByteLetters(dict):
    """How the byte-level vocabulary spells each character."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordTokenizer(dict):
    """Encodes texts with a tokenizer that drops white space, so that a text is the sum of its words.

    Results are bytes: the ids as little-endian unsigned 32-bit numbers. The mapping itself holds the
    words encoded so far.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(definition)
        self._word_model, self._letters = self._whole.model, _ByteLetters()

    @classmethod
    def shared(cls, definition: str) -> WordTokenizer:
        """This worker's tokenizer of the definition; its cache lasts over tasks."""
        key = hash(definition)
        if key not in _tokenizers:
            _tokenizers[key] = cls(definition)
        return _tokenizers[key]

    def _encode(self, text: str) -> bytes:
        """Plain words go straight to the vocabulary; all else takes the tokenizer's full path."""
        if text.isalpha() and text.isascii():
            return array("I", [x.id for x in self._word_model.tokenize(text.lower())]).tobytes()
        if text.isalpha() and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            lower = text.lower()
            if lower.isalpha():
                return array("I", [x.id for x in self._word_model.tokenize(lower.translate(self._letters))]).tobytes()
        return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        parts = None if word.isalpha() else _ENDING.fullmatch(word)
        if parts and parts[1].lower().isalpha():  # a word and its punctuation are encoded apart anyway
            stem, ending = parts.groups()
            ids = self[stem] + self[ending]
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if any(x in text for x in "\x1c\x1d\x1e\x1f"):  # white space to Python but not to the tokenizer
            return self._encode(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))
