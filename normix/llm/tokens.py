"""Token ids of whole texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

# Words whose ids a task remembers at once. The first ones are mostly the frequent ones, so
# the memory starts anew only after NEW_WORDS further parts that it lacks, as where the language changes.
WORDS_KEPT = 300_000
NEW_WORDS = 3_000_000
LONGEST_KEPT = 64

_SPACE_INSIDE_A_RUN = re.compile(r" (?:(?=\s)|\Z)(?<=\s )")
_BEFORE_A_WORD = re.compile(r"(?= \S)")
# Latin letters, perhaps punctuation, perhaps a line break and more of the same.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|#$%&*]*)(?:\n([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|#$%&*]*))?")


def _byte_letters() -> dict[int, str]:
    """The printable letter by which a byte-level vocabulary writes each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _KnownWords(dict):
    """Little-endian 32-bit ids of text parts, encoded on first use.

    A word with punctuation, or with another word on the next line, takes the
    ids of its pieces, which are met far more often than such a part as a whole.
    """

    def __init__(self, tokenizer, prefix: str, line_starts: _KnownWords | None = None):
        super().__init__()
        self.tokenizer, self.prefix, self.line_starts = tokenizer, prefix, self if line_starts is None else line_starts
        self.model, self.letters = tokenizer.model, _byte_letters()
        self.first_letter = prefix.translate(self.letters)
        self.lacked = 0
        self.marks = {mark: self._merged(mark) for mark in ("", "\n")}

    def _merged(self, word: str, first_letter: str = "") -> bytes:
        """Ids of a text that the pre-tokenizer leaves in one piece."""
        if not word.isascii() or word == "\n":
            word = word.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.model.tokenize(first_letter + word)] if word else []
        return struct.pack(f"<{len(ids)}I", *ids)

    def _of_marks(self, marks: str) -> bytes:
        if marks in self.marks:
            return self.marks[marks]
        ids = self._merged(marks)
        if len(marks) <= 3:
            self.marks[marks] = ids
        return ids

    def __missing__(self, part: str) -> bytes:
        if part.isalpha() and part.isascii():
            ids = self._merged(part, self.first_letter)
        elif plain := _PLAIN_WORD.fullmatch(part):
            word, marks, next_word, next_marks = plain.groups()
            if next_word:
                return self[word] + self._of_marks(marks) + self.marks["\n"] + self.line_starts[next_word] + self._of_marks(next_marks)
            ids = self[word] + self._of_marks(marks) if marks else self._merged(word, self.first_letter)
        else:
            ids = self.tokenizer.encode(self.prefix + part, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= WORDS_KEPT:
            self.lacked += 1
            if self.lacked < NEW_WORDS:
                return ids
            self.clear()
            self.lacked = 0
        if len(part) <= LONGEST_KEPT:
            self[part] = ids
        return ids


class TextEncoder:
    """Encodes texts, looking up words that it has met before.

    A byte-level BPE never merges across the start of a word, and a space
    before a word belongs to that word. So a text can be cut before such
    spaces, and each part has the same ids wherever it stands.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.parts = _KnownWords(tokenizer, "")
        self.words = _KnownWords(tokenizer, " ", self.parts)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if _SPACE_INSIDE_A_RUN.search(text):
            return b"".join(map(self.parts.__getitem__, _BEFORE_A_WORD.split(text)))
        first, *words = text.split(" ")
        return self.parts[first] + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so that its known words serve all its tasks."""
    return TextEncoder(path)
