"""Words of texts, and tables that compute a row of numbers once per distinct word."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

LETTER_RUN = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case; none for null and empty texts."""
    found = LETTER_RUN.findall(text.lower()) if text else []
    if all(map(str.isalpha, found)):
        return found
    # The pattern also takes number signs such as ² and ½, which are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


class _Numbers(dict):
    """Numbers words in order of appearance and remembers the new ones."""

    def __init__(self):
        super().__init__({"": 0})
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number


class WordTable:
    """``values[numbers(words)]`` are the rows of ``compute(words)``; an empty word has zeros.

    Rows are kept for later texts. The table starts afresh once it holds more
    than ``most`` words, which bounds memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, most: int = 200_000):
        self.compute, self.width, self.most = compute, width, most
        self._clear()

    def _clear(self) -> None:
        self.known = _Numbers()
        self.values = np.zeros((1, self.width), np.float32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """Row numbers of the words, valid until the next call."""
        if len(self.known) > self.most:
            self._clear()
        found = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        fresh, self.known.fresh = self.known.fresh, []
        if fresh:
            size = len(self.known)
            if size > len(self.values):
                grown = np.zeros((max(size, 2 * len(self.values)), self.width), np.float32)
                grown[: len(self.values)] = self.values
                self.values = grown
            self.values[size - len(fresh) : size] = self.compute(fresh)
        return found
