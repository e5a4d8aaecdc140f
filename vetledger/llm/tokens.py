"""Token ids of whole texts from a public tokenizer file, as packed bytes."""

from __future__ import annotations

import os
import re

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
# How a byte-level vocabulary writes bytes that are no printable characters of Latin-1.
_HIDDEN = [*range(0, 33), *range(127, 161), 173]
_SHOWN = {byte: 256 + k for k, byte in enumerate(_HIDDEN)}


class WordTokens(dict):
    """Encodes texts word by word and remembers the ids of words seen before.

    Only for tokenizers that drop white space and lower-case letters, so that the
    ids of a text are those of its words in order. ``limit`` bounds the memory.
    """

    def __init__(self, path: str, limit: int = 1_200_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merge = self.whole.model.tokenize
        self.packed = [k.to_bytes(4, "little") for k in range(self.whole.get_vocab_size())]
        self.limit = limit

    def _full(self, text: str) -> bytes:
        return b"".join([self.packed[k] for k in self.whole.encode(text, add_special_tokens=False).ids])

    def __missing__(self, word: str) -> bytes:
        """A word of letters goes straight to the merges; a comma or full stop after it has an id of its own."""
        if word[-1] in ",." and _LETTERS.fullmatch(word, 0, len(word) - 1):
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha():
            ids = b"".join([self.packed[t.id] for t in self.merge(word.lower())])
        elif _LETTERS.fullmatch(word):
            ids = b"".join([self.packed[t.id] for t in self.merge(word.lower().encode().decode("latin-1").translate(_SHOWN))])
        else:
            ids = self._full(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if _SEPARATORS.search(text):  # white space for Python, not for tokenizers
            return self._full(text)
        if len(self) > self.limit:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


_LOADED: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """The encoder of a file, loaded once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _LOADED:
        _LOADED[path] = WordTokens(path)
    return _LOADED[path]
