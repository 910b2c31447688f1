"""Token ids of whole texts, with each distinct word tokenized once for a task.

The word tokenizer drops white space and never joins characters across it, so
the ids of a text are the ids of its words in turn.  It also cuts words into
parts, such as letters and the marks after them, whose ids are kept as well: a
new word then costs only its new parts.
"""

from __future__ import annotations

import re
from codecs import charmap_decode
from functools import lru_cache
from string import punctuation
from struct import pack
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: The parts that the tokenizer cuts a lower-case ASCII word into.
PARTS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+")
#: The character that stands for each byte in the tokenizer's vocabulary: itself where it is
#: printable, and otherwise the next one from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
OTHERS = sorted({*range(0x100)} - PRINTABLE)
BYTE_SIGNS = "".join(chr(byte if byte in PRINTABLE else 0x100 + OTHERS.index(byte)) for byte in range(0x100))
#: New words and parts that one task keeps; beyond them, it drops those not met since it was last full.
CACHED_WORDS = 600_000


class WordTokens(dict):
    """The ids of words (byte strings), packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.earlier: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        # The steps of the tokenizer, called apart: whole calls cost several times as much for one word.
        self.model, self.normalizer, self.splitter = (
            self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        )

    def __missing__(self, word: bytes) -> bytes:
        found = self.earlier.pop(word, None)
        if found is not None:
            self[word] = found
            return found
        if b"<|" in word:  # may hold a special token
            found = self._packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        elif word.isalpha() and word.islower():  # ASCII letters only, which no step changes
            found = self._part(word.decode())
        elif word.isascii():
            parts = PARTS.findall(word.lower())
            found = b"".join(map(self.__getitem__, parts)) if len(parts) > 1 else self._bytes(parts[0])
        else:
            found = self._accented(word)
        self[word] = found
        return found

    def _accented(self, word: bytes) -> bytes:
        """The ids of a word with characters beyond ASCII."""
        text = word.decode()
        stem = text.rstrip(punctuation)
        # Marks after a letter are a part of their own; some letters end in an accent when normalized.
        if stem != text and stem[-1:].lower().isalpha() and is_normalized("NFC", stem[-1]):
            stem = stem.encode()
            return self[stem] + self[word[len(stem) :]]
        if text.isalpha() and is_normalized("NFC", text):
            lower = text if text.islower() else "".join(map(str.lower, text))  # each letter for itself, as the tokenizer does
            if lower.isalpha():  # one part
                return self._bytes(lower.encode())
        parts = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
        return b"".join([self._part(part) for part, _ in parts])

    def _bytes(self, part: bytes) -> bytes:
        return self._part(charmap_decode(part, "strict", BYTE_SIGNS)[0])

    def _part(self, part: str) -> bytes:
        return self._packed([x.id for x in self.model.tokenize(part)])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)

    def of(self, text: bytes) -> bytes:
        """The packed ids of a whole text in UTF-8."""
        if len(self) > CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        # The tokenizer lower-cases all but its special tokens, which hold these marks.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokens of the tokenizer at ``path``, kept for all tasks that one Python worker runs."""
    return WordTokens(path)
