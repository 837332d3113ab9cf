"""Near-duplicate documents by SimHash fingerprints, matched through the words of a covering code.

Comparing all fingerprints with each other is out of the question, so they meet
at anchors.  The anchors are the words of a covering code on 64 bits: every
fingerprint lies within the code's covering radius of one.  The code is the
direct sum of four perfect codes (two Golay codes of 23 bits, a Hamming code of
15 and a repetition code of 3), so the nearest anchor is unique and found block
by block.  Two fingerprints that differ in at most t bits have a word halfway
between them; each is copied to every anchor within the covering radius plus its
half of the threshold, hence both reach the halfway word's anchor and are
compared there.  That takes about 17 copies for two bits instead of over 100.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.staging import named_texts, numbered, staged
from loanlens.llm.text_columns import in_slices

#: Perfect codes as (length, errors corrected, generator polynomial); their lengths add up to 64.
BLOCKS = ((23, 3, 0b101011100011), (23, 3, 0b101011100011), (15, 1, 0b10011), (3, 1, 0b111))


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: each bit is the majority of that bit over the hashes of its word shingles."""
    words = text.lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])],
                      dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        rows = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint", shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit fingerprint of each text as a signed long; 0 for texts without a word and for nulls."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from in_slices((fingerprint(t.as_py() or b"", shingle_words) for t in batch), lambda _: 1,
                                 lambda rows: pa.array(np.array(rows, dtype=np.uint64).view(np.int64)))

    return docs.withColumn(into, simhash(F.col(f"`{text}`").cast("string").cast("binary")))


@cache
def nearest_errors(length: int, radius: int, generator: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables of one perfect code: the syndrome of each bit, and the bits to flip for each syndrome."""
    degree = generator.bit_length() - 1
    syndromes, value = [], 1
    for _ in range(length):
        syndromes.append(value)
        value <<= 1
        value ^= generator if value >> degree else 0
    errors = np.zeros(1 << degree, dtype=np.uint64)
    for weight in range(1, radius + 1):
        for bits in combinations(range(length), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= syndromes[b]
            errors[syndrome] = sum(1 << b for b in bits)
    return np.array(syndromes, dtype=np.uint64), errors


def anchors(words: np.ndarray) -> np.ndarray:
    """The nearest anchor of each 64-bit word."""
    found, shift = np.zeros_like(words), 0
    for block in BLOCKS:
        syndromes, errors = nearest_errors(*block)
        part = words >> np.uint64(shift) & np.uint64((1 << block[0]) - 1)
        syndrome = np.zeros_like(part)
        for bit, value in enumerate(syndromes):
            syndrome ^= (part >> np.uint64(bit) & np.uint64(1)) * value
        found |= (part ^ errors[syndrome]) << np.uint64(shift)
        shift += block[0]
    return found


def reached_anchors(words: np.ndarray, bits: int) -> list[np.ndarray]:
    """For each word, the anchors of all words that differ from it in at most ``bits`` bits."""
    flips = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    near = np.stack([anchors(words ^ np.uint64(flip)) for flip in flips], axis=1)
    return [np.unique(row) for row in near]


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs a < b of distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits."""
    half = (max_bits + 1) // 2

    @F.arrow_udf("array<long>")
    def reach(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                words = batch[at:at + 4096].to_numpy(zero_copy_only=False).view(np.uint64)
                yield pa.array([row.view(np.int64) for row in reached_anchors(words, half)], pa.list_(pa.int64()))

    copies = staged(fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(reach("fingerprint")).alias("anchor")),
                    "simhash-anchors")
    a = copies.select("anchor", F.col("fingerprint").alias("a"))
    b = copies.select("anchor", F.col("fingerprint").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return a.join(b, (a["anchor"] == b["anchor"]) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per input row: key, fingerprint (long) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest key reachable over links.  Null and empty
    texts have fingerprint 0 and link like any other.  Null keys belong to a
    component but never name it, unless it has no other.  Other columns are not read.
    """
    prints = staged(with_fingerprints(docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")),
                                      shingle_words=shingle_words).select("id", "fingerprint"), "simhash-fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-classes")
    roots = connected_components(near_links(classes, max_bits))
    rooted = staged(classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")), "simhash-roots")
    named = staged(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-names")
    members = staged(rooted.join(named, "root").select("fingerprint", "component_id"), "simhash-members")
    return prints.join(members, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                            max_bits: int = 2) -> DataFrame:
    """The row with the smallest key of each component, with all its columns.

    Keys may be missing or repeated: one row of a component stays in any case, one
    without a key only if no other has one.
    """
    rows = numbered(docs, "simhash-rows")
    found = near_duplicates(named_texts(rows, key, text), "name", "body", shingle_words, max_bits)
    dropped = staged(found.where("name != component_id").select("name.row"), "simhash-dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
