"""Exact token counts of every prefix of a text under a SentencePiece BPE model.

A BPE encoding of a prefix is the encoding of a shorter prefix plus one piece.
Which piece is last is decided locally: two neighbouring pieces belong to an
encoding exactly when no merge would have joined them across their boundary.
So one pass over the text fills a table of counts, one entry per prefix, and
"how many tokens are the first k characters" or "where do I cut for a budget of
n tokens" become look-ups that never encode the text again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text_columns import WordCache, in_slices, tokenizer_file

SPACE_MARK = "▁"
#: Pieces hold spaces only at their start, so a text falls apart into these segments.
SEGMENT = re.compile(r" *[^ ]+| +")
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Most vocabularies never join Latin letters and other characters; shorter segments recur more often.
SHORT_SEGMENT = re.compile(f" *[{LATIN}]+| *[^ {LATIN}]+| +")
NEVER = float("inf")


class PrefixCounter:
    """The prefix table of single segments for one model."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.order = {}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
                self.order[model.id_to_piece(i).replace(SPACE_MARK, " ")] = -model.get_score(i)
        if any(" " in piece.lstrip(" ") for piece in self.order):
            raise ValueError("pieces with a space after a letter are not supported")
        self.segment = SHORT_SEGMENT if all(map(SHORT_SEGMENT.fullmatch, self.order)) else SEGMENT
        sizes: dict[str, set[int]] = {}
        for piece in self.order:
            sizes.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths of the pieces that end in given two characters, longest first.
        self.sizes = {end: sorted(found | ({1} if end[-1] in self.order else set()), reverse=True)
                      for end, found in sizes.items()}
        self.chains: dict[str, tuple[list, list] | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.deltas = WordCache(self.segment_deltas)

    def merge(self, text: str) -> tuple[list[str], int]:
        """The pieces of a short text by repeated best merge, and the length of the last merge's left part."""
        parts, left = list(text), 0
        while len(parts) > 1:
            rank, at = min((self.order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            left = len(parts[at])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts, left

    def edges(self, piece: str) -> tuple[list, list] | None:
        """What grows at the left and right edge while ``piece`` is merged: (part, rank), shortest first.

        None for a piece that merging never reaches.
        """
        if piece not in self.chains:
            if len(piece) == 1:
                self.chains[piece] = [(piece, 0.0)], [(piece, 0.0)]
            else:
                parts, left = self.merge(piece)
                halves = len(parts) == 1 and (self.edges(piece[:left]), self.edges(piece[left:]))
                rank = self.order.get(piece, NEVER)
                self.chains[piece] = halves and all(halves) and (
                    halves[0][0] + [(piece, rank)], halves[1][1] + [(piece, rank)]) or None
        return self.chains[piece]

    def stay_apart(self, first: str, second: str) -> bool:
        """Whether an encoding can hold ``first`` followed by ``second``."""
        rights, lefts = self.edges(first)[1], self.edges(second)[0]
        i = j = 0
        while True:
            grow_first = rights[i + 1][1] if i + 1 < len(rights) else NEVER
            grow_second = lefts[j + 1][1] if j + 1 < len(lefts) else NEVER
            across = self.order.get(rights[i][0] + lefts[j][0], NEVER)
            if across < grow_first and across <= grow_second:  # of equal merges the leftmost comes first
                return False
            if grow_first == grow_second == NEVER:
                return True
            if grow_first <= grow_second:
                i += 1
            else:
                j += 1

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, the last piece of an encoding ("" at the start)."""
        if len(self.apart) >= 2_000_000:
            self.apart.clear()
        found = self.edges(piece) is not None and (not before or self.stay_apart(before, piece))
        self.apart[before, piece] = found
        return found

    def segment_deltas(self, segment: str) -> bytes:
        """For each prefix of the segment, by how much its count differs from that of the prefix before (int8)."""
        order, known, sizes = self.order, self.apart.get, self.sizes
        last, counts, steps = [""], [0], []
        for end in range(1, len(segment) + 1):
            symbol = segment[end - 1]
            total = counts[-1] + (1 if symbol in order else len(symbol.encode()))  # without a piece: its bytes
            piece = symbol
            for size in sizes.get(segment[max(0, end - 2):end], ()):
                if size > end:
                    continue
                candidate = segment[end - size:end]
                if candidate in order:
                    before = last[end - size]
                    fits = known((before, candidate))
                    if fits is None:
                        fits = self.fits(before, candidate)
                    if fits:
                        piece, total = candidate, counts[end - size] + 1
                        break
            steps.append(total - counts[-1] & 255)
            last.append(piece)
            counts.append(total)
        return bytes(steps)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Token counts of text[:1], text[:2], ..., the whole text."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        segments = self.segment.findall(" " + text.replace(SPACE_MARK, " "))  # the model puts a space before each text
        steps = np.frombuffer(b"".join(map(self.deltas.__getitem__, segments)), dtype=np.int8)
        return np.cumsum(steps, dtype=np.int32)[1:]


@lru_cache(maxsize=2)
def prefix_counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def _int_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def with_prefix_counts(docs: DataFrame, text: str = "text", into: str = "prefix_tokens",
                       model_file: str | None = None) -> DataFrame:
    """Add an array whose k-th entry (from 1) is the exact token count of the first k characters of ``text``.

    Begin, end and other special tokens are not counted.  A null or empty text
    has an empty array.  An existing column named ``into`` is replaced; all other
    columns and rows stay as they are.
    """
    path = tokenizer_file("piece_bpe_32k.model", model_file)

    @F.arrow_udf("array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(path)
        for batch in batches:
            yield from in_slices((counter.prefix_counts(t.as_py() or "") for t in batch), len, _int_lists)

    return docs.withColumn(into, count(F.col(f"`{text}`").cast("string")))


def token_total(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.when(F.size(prefix_tokens) > 0, F.element_at(prefix_tokens, -1)).otherwise(0)


def tokens_of_first(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` characters; of the whole text if it is shorter."""
    at = F.least(F.lit(n_chars) if isinstance(n_chars, int) else n_chars, F.size(prefix_tokens))
    return F.when(at > 0, F.get(prefix_tokens, at - 1)).otherwise(0)


def longest_prefix_within(prefix_tokens: Column, max_tokens: int) -> Column:
    """Characters of the longest prefix of at most ``max_tokens`` tokens (a longer prefix may need fewer tokens)."""
    fitting = F.transform(prefix_tokens, lambda n, i: F.when(n <= max_tokens, i + 1))
    return F.coalesce(F.array_max(fitting), F.lit(0))
