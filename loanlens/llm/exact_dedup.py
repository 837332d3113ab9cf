"""Exact deduplication: rows whose texts are equal but for white space keep one representative.

Rows are grouped by a 128-bit hash of the normalised text.  Only texts whose
hash occurs more than once are read again, and inside those groups the bytes
themselves are compared, so a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.staging import named_texts, numbered, staged

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; empty for null."""
    return reduce(lambda c, blank: F.replace(c, F.lit(blank), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def content_hash(text: Column) -> Column:
    """128-bit hash of a text as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per input row: key, keep_id, group_size, kept and text_sha256 (of the normalised text).

    Of equal texts, the row with the most characters in its original text stays,
    then the one with the smallest key.  Null texts count as empty, a null key
    is the last choice.  Rows that repeat both key and text are one document
    delivered twice: they get the same answer, and group_size counts each.
    Other columns are not read.
    """
    body, key_col = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), F.col(f"`{key}`")
    normal = without_white_space(F.col("body"))
    rows = docs.select(key_col.alias("id"), body.alias("body"))
    digests = staged(rows.select("id", hashed(normal).alias("hash"), F.sha2(normal, 256).alias("text_sha256")),
                     "exact-dedup-hashes")
    shared = staged(digests.groupBy("hash").count().where("count > 1").select("hash"), "exact-dedup-shared")
    members = (rows.withColumn("hash", hashed(normal)).join(shared, "hash", "left_semi")
               .select("id", "hash", normal.alias("content"), F.length("body").alias("n_chars"),
                       F.sha2(normal, 256).alias("text_sha256")))
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col("id").isNull().alias("unnamed"), "id"))
    groups = staged(members.groupBy("hash", "content").agg(best["id"].alias("keep_id"), F.count("*").alias("group_size")),
                    "exact-dedup-groups")
    repeated = members.join(groups, ["hash", "content"]).select("id", "keep_id", "group_size", "text_sha256")
    single = digests.join(shared, "hash", "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return single.unionByName(repeated).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def without_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The choice is that of ``exact_duplicates``.  Keys may be missing or repeated: of
    rows that repeat both key and text one stays, and no other text goes with them.
    """
    rows = numbered(docs, "exact-dedup-rows")
    dropped = exact_duplicates(named_texts(rows, key, text), "name", "body").where("not kept").select("name.row")
    return rows.join(staged(dropped, "exact-dedup-dropped"), "row", "left_anti").select("doc.*")
