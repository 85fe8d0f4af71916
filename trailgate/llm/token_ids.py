"""Token ids of texts from a tokenizer file.

The tokenizer's definition is read once where the job starts and travels with the tasks, so executors
need no copy of the file.
"""

from __future__ import annotations

import string
from array import array
from functools import cached_property
from pathlib import Path
from unicodedata import is_normalized

import numpy as np

_MOST_WORDS = 400_000
_PUNCTUATION = string.punctuation.encode()


class _ByteLevel(dict):
    """The byte-level spelling of each character, as the tokenizer's model expects it."""

    def __missing__(self, character: str) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        ((spelled, _),) = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(character)
        self[character] = spelled
        return spelled


class _WordIds(dict):
    """Encoded ids by word, filled on first use."""

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.spelled = _ByteLevel()
        self.dtype = np.dtype("u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "u4")

    def _ids(self, word: bytes) -> list[int]:
        if word.isalpha():  # A-Z and a-z only, which are spelled as they are
            return [t.id for t in self.model.tokenize(word.lower().decode("ascii"))]
        text = word.decode("utf-8", "replace")
        if text.isalpha() and is_normalized("NFC", text):
            lower = "".join(map(str.lower, text))
            if lower.isalpha():
                return [t.id for t in self.model.tokenize("".join(map(self.spelled.__getitem__, lower)))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(_PUNCTUATION)
        if letters != word and (letters.isalpha() or letters.decode("utf-8", "replace").isalpha()):
            # Not kept: the same letters come with and without a full stop, and the table is better filled with words.
            return self[letters] + self[word[len(letters) :]]
        encoded = self[word] = array(self.dtype.char, self._ids(word)).tobytes()
        return encoded


#: One table for each tokenizer in this process, kept while Spark reuses its Python workers.
_tables: dict[str, _WordIds] = {}


class WordTokenizer:
    """Ids of whole texts, for byte-level tokenizers that ignore case, drop white space and never merge
    across it or across the border of letters and punctuation.

    For these, each distinct word is tokenized once and then looked up, with the same ids as for the
    whole text. Words of letters alone go straight to the tokenizer's model; others take its full path.
    The table of known words starts afresh when it reaches a fixed size.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return type(self), (self.definition,)

    @cached_property
    def _table(self) -> _WordIds:
        # Looked up once a task: the definition is megabytes long, and each lookup compares it whole.
        if self.definition not in _tables:
            _tables[self.definition] = _WordIds(self.definition)
        return _tables[self.definition]

    @property
    def dtype(self) -> np.dtype:
        """Unsigned type of the ids in encoded texts."""
        return self._table.dtype

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a text as consecutive integers of ``dtype``; empty for a null text."""
        table = self._table
        if len(table) > _MOST_WORDS:
            table.clear()
        return b"".join(map(table.__getitem__, (text or b"").split()))
