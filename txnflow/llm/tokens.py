"""Token ids of whole texts from a tokenizers file, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from array import array

#: A text may be cut before a space that a non-space follows: no token of the supported
#: tokenizers reaches from the left of such a space to its right.
WORD_START = re.compile(r" (?=\S)")
#: Letters, then signs that start no contraction: two units to the tokenizers.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
SAMPLE_WORDS = ("the", "Hello", "internationalisation", "Straße", "élève", "Ñandú", "qzxvkj")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level BPE vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_ALPHABET = byte_alphabet()


def byte_spelling_after_space(word: str) -> str:
    return "Ġ" + (word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_ALPHABET))


def lower_byte_spelling(word: str) -> str:
    word = word.lower()
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_ALPHABET)


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    Words repeat, so this dictionary keeps the ids of each word (as after a space).  It is
    emptied when it holds ``max_words``, which bounds its memory and changes no result.
    Plain words go straight to the tokenizer's model where that gives the tokenizer's own ids.
    """

    def __init__(self, path: str, max_words: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.max_words = max_words
        self.signs: dict[str, bytes] = {}
        self.form = next((f for f in (byte_spelling_after_space, lower_byte_spelling) if self._agrees(f)), None)

    def _agrees(self, form) -> bool:
        return all([t.id for t in self.model.tokenize(form(w))] == self._full(" " + w) for w in SAMPLE_WORDS)

    def _full(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        plain = self.form and PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = array("I", self._full(" " + word)).tobytes()
        elif signs := plain[2]:
            after = self.signs.get(signs) or array("I", self._full("a" + signs)[1:]).tobytes()
            self.signs[signs] = after
            ids = self[plain[1]] + after  # looking up the letters may empty both dictionaries
        else:
            ids = array("I", [t.id for t in self.model.tokenize(self.form(word))]).tobytes()
        if len(self) >= self.max_words:
            self.clear()
            self.signs.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = WORD_START.split(text)
        return array("I", self._full(first)).tobytes() + b"".join(map(self.__getitem__, rest))


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker process's encoder for a tokenizer file; it lasts from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
