"""Words and word windows of many texts at once, as numpy arrays."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass
class Words:
    """``codes`` numbers each word of the texts, one text after another, by its place in
    ``distinct``; text n has the words from ``starts[n]`` up to ``starts[n + 1]``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self, normalise: Callable[[str], str] | None = None) -> np.ndarray:
        """A 64-bit hash for every word, the same in every task."""
        distinct = self.distinct
        if normalise:
            distinct = np.array([normalise(word) for word in distinct], dtype=object)
        if not len(distinct):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(distinct, categorize=False)[self.codes]


def split_words(texts: Iterable[str | None]) -> Words:
    """Words are what white space separates; null texts have none."""
    found = [WORD.findall(text or "") for text in texts]
    starts = np.concatenate([[0], np.cumsum([len(words) for words in found], dtype=np.int64)]).astype(np.int64)
    codes, distinct = pd.factorize(np.array([word for words in found for word in words], dtype=object))
    return Words(codes, starts, distinct)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, places: Iterable[int]) -> np.ndarray:
    """Hash of the words at the given places of the window that starts at each word.

    The last windows reach beyond the array and are left out.
    """
    places = list(places)
    count = max(0, len(hashes) - max(places))
    total = np.zeros(count, np.uint64)
    for place in places:
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[place : place + count]
    return mixed(total)


def window_owners(starts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows of ``span`` words that lie within one text, and the texts' numbers."""
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(owner))
    inside = first + span <= starts[1:][owner] if len(owner) else np.zeros(0, bool)
    return first[inside], owner[inside]


def totals(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Sum of ``values`` per text."""
    return np.bincount(owner, weights=values, minlength=texts)


def repeated_window_words(words: Words, span: int = 3) -> np.ndarray:
    """Per text, how many words lie in a window of ``span`` words that the text holds more than once."""
    texts = len(words.counts)
    first, owner = window_owners(words.starts, span)
    if not len(first):
        return np.zeros(texts, np.int64)
    keys = window_hashes(mixed(words.codes.astype(np.uint64)), range(span))[first]
    keys = mixed(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.codes), bool)
    for place in range(span):
        covered[first[again] + place] = True
    before = np.concatenate([[0], np.cumsum(covered)])
    return before[words.starts[1:]] - before[words.starts[:-1]]
