"""Encode texts with a tokenizer file, remembering the ids of words already seen."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# Unicode's white space, as the tokenizers' own patterns understand it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"!-&(-/:-@\[-`{-~"  # ASCII punctuation without the apostrophe, which may belong to a word
WORD = re.compile(
    f" ?[{LETTERS}]+(?![^{SPACE}{MARKS}])"
    f"| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


class WordMemoTokenizer(dict):
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    The byte-level and word-level BPE files both split a text before each
    space that a word follows, and between letters and marks, and merge only
    within such a part.  So the ids of a text are the ids of its parts, one
    after another, and this dictionary remembers each part's.  It is emptied
    when it holds ``most_words``.  A text in which a special token is written out is
    left to the tokenizer as a whole, which gives that token's own id.
    """

    def __init__(self, path: str, most_words: int = 2_000_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_words = most_words

    def __missing__(self, word: str) -> bytes:
        self[word] = found = self._ids(word)
        return found

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; null and empty texts have none."""
        if len(self) > self.most_words:
            self.clear()
        text = text or ""
        if any(token in text for token in self.added):
            return self._ids(text)
        return b"".join(map(self.__getitem__, WORD.findall(text)))


@lru_cache(maxsize=2)
def load_tokenizer(path: str, most_words: int = 2_000_000) -> WordMemoTokenizer:
    """One tokenizer per Python worker and file."""
    return WordMemoTokenizer(path, most_words)
