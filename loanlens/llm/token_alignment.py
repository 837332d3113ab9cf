"""Align the tokens that two vocabularies give to the same text.

Both token lists are laid over the bytes of the text.  Where a token of each ends
at the same byte, the lists are cut, and the tokens between two cuts form a group.
Within a group, tokens that share bytes are linked.  The shared ends come from the
keys that two dictionaries, from end to token number, have in common.  Neither
vocabulary joins words across a space, so a text is aligned word by word and
each word only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.hot_keys import joined_with_table
from loanlens.llm.packing import byte_letters
from loanlens.llm.staging import staged
from loanlens.llm.text_columns import WordCache, in_slices, tokenizer_file
from loanlens.llm.token_counts import LATIN, SHORT_SEGMENT, SPACE_MARK

#: A lone space between two words: no token of either vocabulary reaches across its left edge.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
MARKS = "!-&(-@\\[-`{-~\n"
#: Words of letters and simple marks fall apart into these units, unless blank characters meet in them.
SIMPLE_WORD = re.compile(f" ?(?![\n])[{LATIN}{MARKS}]+")
UNIT = re.compile(f" ?[{LATIN}]+| ?[{MARKS}]+")
LETTERS = re.compile(f" ?[{LATIN}]+")
#: A pair of linked ids is one number: the first id times this, plus the second.
PAIR_BASE = 1 << 32


class TokenAligner:
    """Aligned words for a byte-level vocabulary and a SentencePiece model that puts a space before each text."""

    def __init__(self, first_file: str, second_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_file(first_file)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = sentencepiece.SentencePieceProcessor(model_file=second_file)
        self.letters = byte_letters()
        values = {letter: value for value, letter in self.letters.items()}
        self.first_bytes = {i: bytes(values[c] for c in token) for token, i in self.first.get_vocab(with_added_tokens=False).items()
                            if all(c in values for c in token)}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                             for i, p in enumerate(pieces)]
        plain = [p.replace(SPACE_MARK, " ") for i, p in enumerate(pieces) if not (self.second.is_control(i) or self.second.is_unknown(i) or self.second.is_byte(i))]
        if any(" " in p.lstrip(" ") for p in plain):
            raise ValueError("pieces with a space after a letter are not supported")
        self.splits_words = all(map(SHORT_SEGMENT.fullmatch, plain))
        self.words = WordCache(self.word, limit=400_000)

    def second_ids(self, unit: str) -> list[int]:
        if unit[0] == " ":
            return self.second.encode(unit[1:]) if len(unit) > 1 else self.second.encode(" ")[:1]
        before = "a" if not LETTERS.match(unit) else "."  # the model would put a space before the unit
        return self.second.encode(before + unit)[len(self.second.encode(before)):]

    def word(self, word: str) -> tuple[str, bytes, int, int, int] | None:
        """The groups of a word with the space before it, its links, and how many tokens of each list and groups it has.

        None if the tokens do not spell the word.
        """
        units = UNIT.findall(word) if self.splits_words and SIMPLE_WORD.fullmatch(word) and "\n\n" not in word else [word]
        if len(units) > 1:
            return joined([self.words[unit] for unit in units])
        data = word.encode()
        if LETTERS.fullmatch(word):
            first = [t.id for t in self.first.model.tokenize(data.decode("latin-1").translate(self.letters))]
        else:
            first = self.first.encode(word, add_special_tokens=False).ids
        second = self.second_ids(word)
        first_spelled, second_spelled = [self.first_bytes[i] for i in first], [self.second_bytes[i] for i in second]
        if b"".join(first_spelled) != data or b"".join(second_spelled) != data:
            return None
        groups, links = align(first, [*map(len, first_spelled)], second, [*map(len, second_spelled)])
        return ";".join(groups), pack(f"<{len(links)}q", *links), len(first), len(second), len(groups)

    def text(self, text: str | None) -> tuple[str, bytes, int, int, int] | None:
        if not text:
            return None
        return joined([self.words[" " + word] for word in WORD_GAP.split(text)])


def joined(words: list[tuple[str, bytes, int, int, int] | None]) -> tuple[str, bytes, int, int, int] | None:
    """The alignment of neighbouring words as one; None if one of them has none."""
    if None in words:
        return None
    groups, links, *sizes = zip(*words)
    return ";".join(groups), b"".join(links), *map(sum, sizes)


def align(first: list[int], first_sizes: list[int], second: list[int], second_sizes: list[int]) -> tuple[list[str], list[int]]:
    """Cut two token lists over the same bytes where both have a token end, and link tokens that share bytes."""
    first_ends, second_ends = ({end: i for i, end in enumerate(accumulate(sizes), 1)} for sizes in (first_sizes, second_sizes))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(first_ends.keys() & second_ends.keys()):
        next_i, next_j = first_ends[end], second_ends[end]
        groups.append(f"{','.join(map(str, first[i:next_i]))}|{','.join(map(str, second[j:next_j]))}")
        left_first = left_second = 0  # bytes of the current tokens that are still to be shared
        while i < next_i:
            left_first, left_second = left_first or first_sizes[i], left_second or second_sizes[j]
            links.append(first[i] * PAIR_BASE + second[j])
            shared = min(left_first, left_second)
            left_first, left_second = left_first - shared, left_second - shared
            i += not left_first
            j += not left_second
    return groups, links


@lru_cache(maxsize=2)
def token_aligner(first_file: str, second_file: str) -> TokenAligner:
    return TokenAligner(first_file, second_file)


def with_alignment(docs: DataFrame, text: str = "text", into: str = "alignment", first_file: str | None = None,
                   second_file: str | None = None) -> DataFrame:
    """Add how the tokens of a space and the text under two vocabularies correspond.

    The struct ``into`` holds ``groups``, written as ids "a1,a2|b1;a3|b2,b3" in text
    order; n_first, n_second, n_groups and n_links; and ``pairs``, each distinct linked
    pair of ids as one number (see PAIR_BASE), with how often it occurs in ``times``.
    Null and empty texts, and texts that their tokens do not spell exactly, have no
    groups and zeros.  An existing column ``into`` is replaced.
    """
    files = tokenizer_file("byte_bpe_50k.json", first_file), tokenizer_file("piece_bpe_32k.model", second_file)
    counts = ("n_first", "n_second", "n_groups", "n_links")

    def column(rows: list) -> pa.Array:
        groups, links, *sizes = zip(*rows)
        found = [np.unique(np.frombuffer(data, "<i8"), return_counts=True) for data in links]
        ends = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in found)], dtype=np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values))) for values in zip(*found)]
        return pa.StructArray.from_arrays([pa.array(groups, pa.string()), *(pa.array(n, pa.int64()) for n in sizes),
                                           pa.array([len(data) // 8 for data in links], pa.int64()), *lists], ["groups", *counts, "pairs", "times"])

    @F.arrow_udf(f"struct<groups: string, {', '.join(f'{n}: bigint' for n in counts)}, pairs: array<bigint>, times: array<bigint>>")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = token_aligner(*files)
        for batch in batches:
            yield from in_slices((aligner.text(t.as_py()) or ("", b"", 0, 0, 0) for t in batch), lambda row: len(row[1]) // 8, column, 500_000)

    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    return docs.select(*kept, aligned(F.col(f"`{text}`").cast("string")).alias(into))


def alignment_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", first_file: str | None = None,
                         second_file: str | None = None) -> DataFrame:
    """How each document's links fare in the whole corpus: which second id usually goes with a first one.

    The count of a pair is the number of documents that link it.  One row per input
    row: the key, the four counts of with_alignment, groups_sha256 (empty without
    tokens), n_best, the links whose count is the highest of their first id (ties
    included), and count_sum over all links.  Null and repeated keys are kept row by row.
    """
    found = with_alignment(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")), "text", "found",
                           first_file, second_file)
    digest = F.when(F.col("found.groups") != "", F.sha2("found.groups", 256)).otherwise("")
    rows = staged(found.select(F.monotonically_increasing_id().alias("row"), "key", digest.alias("groups_sha256"), "found.n_first", "found.n_second",
                               "found.n_groups", "found.n_links", "found.pairs", "found.times"), "alignment-rows")
    uses = staged(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("uses")).withColumn(
        "first", F.floor(F.col("pair") / PAIR_BASE)), "alignment-pairs")
    best = uses.groupBy("first").agg(F.max("uses").alias("most"))
    table = staged(uses.join(best, "first").select("pair", "uses", F.col("uses").alias("count"), (F.col("uses") == F.col("most")).alias("is_best")),
                   "alignment-counts")
    links = rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = joined_with_table(links, table, ["pair"]).groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.join(sums, "row", "left").select(
        F.col("key").alias(key), "n_first", "n_second", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
