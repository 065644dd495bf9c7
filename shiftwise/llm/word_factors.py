"""Equal stretches of words inside texts: a dictionary of basic factors.

For each length 1, 2, 4, ... every stretch of that many words has a number,
and two stretches share one exactly if they are equal. A stretch of twice the
length is the pair of its halves' numbers, so each length costs one sort, and
any two stretches can be compared in a few steps, however long they are.

Many texts are numbered together. Their words have numbers of their own, so no
stretch equals one of another text or one that runs from text to text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np

_WORDS_AT_ONCE = 1 << 18


def words_of(text: str) -> list[bytes]:
    """The words between white space (space, tab, line and page breaks)."""
    return text.encode().split()


def in_groups(texts: Iterable[str], at_once: int = _WORDS_AT_ONCE) -> Iterator[list[list[bytes]]]:
    """The texts' words, in groups of texts that hold about ``at_once`` words;
    a longer text is a group of its own."""
    group, held = [], 0
    for words in map(words_of, texts):
        if group and held + len(words) > at_once:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield group


def word_numbers(group: list[list[bytes]]) -> np.ndarray:
    """The words of all texts in a row; equal words of one text, and only
    these, have the same number."""
    new = count()
    numbered = (map(defaultdict(new.__next__).__getitem__, words) for words in group)
    return np.fromiter(chain.from_iterable(numbered), np.int64, sum(map(len, group)))


class Factors:
    """The stretches of ``width`` words: ``names`` by the place they start at,
    ``places`` sorted by name, and ``again``, whether a place in that order has
    the same name as the one before it."""

    def __init__(self, width: int, keys: np.ndarray):
        self.width = width
        self.places = np.argsort(keys, kind="stable")
        in_order = keys[self.places]
        self.again = np.zeros(len(keys), bool)
        self.again[1:] = in_order[1:] == in_order[:-1]
        self.names = np.empty(len(keys), np.int32)
        self.names[self.places] = np.cumsum(~self.again) - 1

    def repeated(self) -> np.ndarray:
        """Places whose stretch occurs elsewhere too."""
        return self.places[self.again | np.append(self.again[1:], False)]


def basic_factors(numbers: np.ndarray) -> Iterator[Factors]:
    """The factors of 1, 2, 4, ... words, up to the first length at which no
    stretch repeats."""
    width, keys = 1, numbers
    while len(keys):
        found = Factors(width, keys)
        yield found
        if not found.again.any():
            return
        first = found.names.astype(np.int64)
        width, keys = 2 * width, first[:-width] * len(first) + first[width:]
