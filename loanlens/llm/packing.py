"""Pack tokenised documents into training sequences of a fixed length with next to no padding.

Documents are cut at multiples of the sequence length; the whole cuts are
sequences of their own and the remainders are packed by minimum bin slack: for
each window, a subset-sum table over the remaining lengths (one bit per sum)
tells how close to full it can get, and backtracking names the lengths to take.
The plan only needs how many remainders there are of each length, and a chosen
combination is repeated as often as the counts allow.  So planning costs the
same for any number of documents, and Spark hands the pieces their places.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.staging import staged
from loanlens.llm.text_columns import WordCache, in_slices, tokenizer_file

#: Words of these characters need no Unicode normalising, and split into the vocabulary's units like this.
PLAIN_WORD = re.compile(r"[!-~ß-öø-ÿ]+")
#: The commonest words: letters, then at most one punctuation mark (a unit of its own), as UTF-8.
LETTERS_AND_MARK = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]?)")
UNIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
PIECE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
#: Pieces of one length that a single task ranks together.
RANKED_TOGETHER = 200


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of texts whose vocabulary drops white space: word by word, each word encoded once."""

    def __init__(self, vocabulary_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.words = WordCache(self.word_ids, limit=600_000)

    def unit_ids(self, unit: bytes) -> list[int]:
        letters = unit.decode("latin-1")
        return [token.id for token in self.model.tokenize(letters if unit.isascii() else letters.translate(self.letters))]

    def word_ids(self, word: bytes) -> bytes:
        common = LETTERS_AND_MARK.fullmatch(word)
        if common:
            letters, mark = common.groups()
            if mark:
                return self.words[letters] + self.words[mark]
            ids = self.unit_ids(letters)
            return pack(f"<{len(ids)}I", *ids)
        text = word.decode()
        if PLAIN_WORD.fullmatch(text) and "<|" not in text:
            ids = [i for unit in UNIT.findall(text) for i in self.unit_ids(unit.encode())]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids. The vocabulary ignores case, but special tokens in a text do not."""
        words = (text if b"<|" in text else text.lower()).split()
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(vocabulary_file: str) -> WordEncoder:
    return WordEncoder(vocabulary_file)


def document_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                    end_id: int = 1, vocabulary_file: str | None = None) -> DataFrame:
    """Tokenise each text, put ``end_id`` behind it, and cut it at multiples of ``capacity``.

    One row per piece: the key, start (ids of the document before it), length,
    ids_crc32 and doc_tokens.  A null or empty text is the end id alone.
    """
    path = tokenizer_file("word_bpe_49k.json", vocabulary_file)

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end = word_encoder(path), np.array([end_id], dtype="<u4").tobytes()
        step = 4 * capacity

        def pieces(value: pa.Scalar) -> list[dict]:
            ids = encoder.encode(value.as_py() or b"") + end
            return [{"start": at // 4, "length": len(ids[at:at + step]) // 4, "ids_crc32": zlib.crc32(ids[at:at + step])}
                    for at in range(0, len(ids), step)]

        for batch in batches:
            yield from in_slices(map(pieces, batch), len, lambda rows: pa.array(rows, pa.list_(PIECE)), 100_000)

    cuts = docs.select(F.col(f"`{key}`").alias(key), cut(F.col(f"`{text}`").cast("string").cast("binary")).alias("cuts"))
    last = F.element_at("cuts", -1)
    # Every text has a piece; a plain inline() would have Spark check that first, by tokenising everything twice.
    return cuts.withColumn("doc_tokens", last["start"] + last["length"]).select(key, "doc_tokens", F.inline_outer("cuts"))


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of remaining lengths, with the longest one in it, whose sum is closest to ``capacity``."""
    longest = max(counts)
    room, spare = capacity - longest, counts | {longest: counts[longest] - 1}
    within, reachable, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in spare if n <= room and spare[n]), reverse=True):
        steps.append((length, reachable))
        copies = min(spare[length], room // length)
        batch = 1
        while copies:  # 1, 2, 4, ... copies at once reach every number of them
            batch = min(batch, copies)
            reachable |= reachable << batch * length & within
            copies -= batch
            batch *= 2
        if reachable >> room & 1:
            break
    target, chosen = reachable.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> target & 1:
            chosen[length] = chosen.get(length, 0) + 1
            target -= length
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length below ``capacity``.

    Returns (length, first_rank, places, first_sequence, offset): the pieces of
    that length ranked first_rank onwards go to consecutive sequences.  Each
    round uses up a length or leaves less than one more round of it, so the plan
    is bounded by the capacity, not by the number of pieces.
    """
    left, used, sequence, places = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0), 0, []
    while left:
        window = fullest_window(left, capacity)
        times = min(left[length] // copies for length, copies in window.items())
        offset = 0
        for length, copies in window.items():
            for _ in range(copies):
                places.append((length, used[length], times, sequence, offset))
                used[length] += times
                offset += length
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack_pieces(pieces: DataFrame, key: str = "doc_id", capacity: int = 2048) -> DataFrame:
    """Give each piece (columns: the key, start, length) its sequence_id and its offset there.

    Sequences hold at most ``capacity`` tokens and have no gaps.  Pieces of one
    length are ranked in cells of a few hundred rows, whatever share of all
    pieces has that length.  ``pieces`` is read several times: pass a written table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    cells = spark.createDataFrame([(n, -(-c // RANKED_TOGETHER)) for n, c in counts.items()], "length long, cells long")
    spread = pieces.join(F.broadcast(cells), "length").withColumn(
        "cell", F.pmod(F.xxhash64(F.col(f"`{key}`"), "start"), "cells")).drop("cells")
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(spread.groupBy("length", "cell").count().select(
        "length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranked_before")), "packing-cells")
    in_cell = Window.partitionBy("length", "cell").orderBy(F.col(f"`{key}`"), "start")
    ranked = (spread.withColumn("rank", F.row_number().over(in_cell) - 1).join(starts, ["length", "cell"])
              .withColumn("rank", F.col("rank") + F.col("ranked_before")).drop("cell", "ranked_before"))
    whole = counts.pop(capacity, 0)
    plan = [(n, first, places, sequence + whole, offset)
            for n, first, places, sequence, offset in plan_windows(counts, capacity)]
    plan += [(capacity, 0, whole, 0, 0)] * bool(whole)
    places = spark.createDataFrame(
        plan, "length long, first_rank long, places long, first_sequence long, offset long")
    fits = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("places"))
    return (ranked.join(F.broadcast(places.withColumnRenamed("length", "place_length")),
                        (F.col("length") == F.col("place_length")) & fits)
            .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                     end_id: int = 1, vocabulary_file: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its place; an empty table gives no rows.

    Only the key and the text are read, so other columns may have any name.
    Repeated rows are packed each on their own, also under a null key.
    """
    pieces = staged(document_pieces(docs, key, text, capacity, end_id, vocabulary_file), "packing-pieces")
    return pack_pieces(pieces, key, capacity).select(
        key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
