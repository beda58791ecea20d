"""Encoding of texts with a public tokenizer file, word by word.

The same words come back all the time, while encoding one costs thousands of times a
dictionary lookup. So every Python worker remembers the ids of the words it has met.
"""

from __future__ import annotations

import re
import struct
import unicodedata

from tokenizers import Tokenizer

#: Words a worker remembers; then it starts anew, which bounds its memory.
REMEMBERED = 1_000_000
#: Texts in which lower case, white space or special tokens work otherwise than in words.
_UNUSUAL = re.compile("[\x1c-\x1fİΣ]|<\\|")
_MARKS = ".,!?;:#$%&*|"


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _spelled_letters(tokenizer: Tokenizer) -> dict[str, str]:
    """How a tokenizer hands letters to its model, for the Latin, Greek and Cyrillic ones that
    it doesn't change first. Empty if it doesn't keep a word of them together."""
    normalize = tokenizer.normalizer.normalize_str
    pieces = lambda text: [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    letters = [c for c in map(chr, range(0x530)) if c.isalpha() and normalize(c) == c]
    spelled = {c: "".join(pieces(c)) for c in letters}
    return spelled if pieces("".join(letters)) == ["".join(spelled.values())] else {}


class WordEncoder:
    """Token ids of whole texts, equal to the tokenizer's own without added tokens.

    For tokenizers that lower-case a text, drop its white space, and split letters, digits
    and other characters from each other before they look for tokens.
    """

    _of_file: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._ids: dict[str, bytes] = {}
        self._spelled = _spelled_letters(self._tokenizer)

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder of this process for a tokenizer file."""
        if path not in cls._of_file:
            cls._of_file[path] = cls(path)
        return cls._of_file[path]

    def _encoded(self, text: str) -> bytes:
        return _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _learned(self, word: str) -> bytes:
        if len(self._ids) >= REMEMBERED:
            self._ids.clear()
        if self._spelled.keys() >= set(word):
            # All that is left to do is the model's part, a fraction of the tokenizer's time.
            spelled = "".join([self._spelled[letter] for letter in word])
            ids = _as_bytes([token.id for token in self._model.tokenize(spelled)])
        else:
            ids = self._encoded(word)
        self._ids[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if _UNUSUAL.search(text) or not (text.isascii() or unicodedata.is_normalized("NFC", text)):
            return self._encoded(text)
        known, parts = self._ids.get, []
        for word in text.lower().split():
            if word[-1] in _MARKS:
                core = word.rstrip(_MARKS)
                if core and core[-1].isalnum():
                    parts.append(known(core) or self._learned(core))
                    word = word[len(core) :]
            parts.append(known(word) or self._learned(word))
        return b"".join(parts)
