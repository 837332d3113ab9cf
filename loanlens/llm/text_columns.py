"""Shared helpers for operators that work on a text column in Python, one Arrow batch at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

LONGEST_CACHED_WORD = 64
WORDS_PER_CACHE = 800_000


def tokenizer_file(name: str, path: str | None = None) -> str:
    """The vocabulary file at ``path``, or ``name`` in the folder the TOKENIZER_DIR variable holds."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache(dict):
    """Remembers what ``compute`` gives for short words; starts anew when it is full, so memory is bounded."""

    def __init__(self, compute: Callable, limit: int = WORDS_PER_CACHE):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= LONGEST_CACHED_WORD:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def in_slices(values: Iterable, size_of: Callable[[object], int], to_array: Callable[[list], pa.Array],
              budget: int = 4_000_000) -> Iterator[pa.Array]:
    """Gather row values into Arrow arrays of about ``budget`` elements, so a batch of long texts stays small."""
    rows, size = [], 0
    for value in values:
        rows.append(value)
        size += size_of(value)
        if size >= budget:
            yield to_array(rows)
            rows, size = [], 0
    if rows:
        yield to_array(rows)
