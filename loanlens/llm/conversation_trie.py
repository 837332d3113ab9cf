"""The prefix trie of conversations: what they have in common, and what a shared prefix saves.

A node is a distinct sequence of first turns.  Totals over whole subtrees come
from a roll-up in bands of fixed depth: a node adds its own figures only to its
ancestors within its band.  The first nodes of the bands form a trie of their own,
many times less deep, whose totals are found in the same way; then each of them
adds its finished total to its ancestors in the band above.  So a node is copied
to one band's worth of ancestors at most, and the number of rounds is the
logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.hot_keys import joined_with_table
from loanlens.llm.staging import staged

#: Turns in a band.
BAND = 16
#: Ids written into one chunk of a list at most.
IDS_TOGETHER = 8192
ROOT = b""
ROWS_TOGETHER = 20_000


def band_ancestors(path: list[bytes], depth: int, band: int) -> list[list[bytes]]:
    """The ancestors that the node at ``depth`` of ``path`` adds to, nearest last.

    First those back to the start of its band; for the first node of a band, that
    is the whole band above.  Such a node has a second list with first nodes of
    bands, back to the start of its band of bands, and so on.
    """
    lists, step = [], 1
    while depth and depth % step == 0:
        at = depth // step
        lists.append([path[i * step] for i in range((at - 1) // band * band, at)])
        step *= band
    return lists


def trie_paths(turns: DataFrame, conversations: DataFrame | None, key: str, order: str, role: str, text: str,
               band: int) -> DataFrame:
    """One row per conversation and depth: conv_id, depth, node (a 128-bit hash of the turns so far), n_bytes, above, is_end."""
    said, by = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (text, role))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(by).cast("string"), F.lit(":"), by, said), 256))
    step = F.struct(F.col(f"`{order}`").alias("place"), by.alias("role"), digest.alias("digest"),
                    F.octet_length(said).cast("long").alias("n_bytes"))
    rows = turns.select(F.col(f"`{key}`").cast("long").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(f"`{key}`").cast("long").alias("conv_id")), allowMissingColumns=True)
    steps = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")).select(
        "conv_id", F.col("steps.digest").alias("digests"), F.col("steps.n_bytes").alias("sizes"))
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("n_bytes", pa.int64()),
                        ("above", pa.list_(pa.list_(pa.binary()))), ("is_end", pa.bool_())])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for conv_id, digests, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                path = [ROOT]
                for digest in digests:
                    path.append(hashlib.sha256(path[-1] + digest).digest()[:16])
                for depth, (node, size) in enumerate(zip(path, [0, *sizes])):
                    rows.append((conv_id, depth, node, size, band_ancestors(path, depth, band), depth == len(digests)))
                    if len(rows) == ROWS_TOGETHER:
                        yield pa.record_batch([*map(pa.array, zip(*rows), schema.types)], schema=schema)
                        rows = []
        if rows:
            yield pa.record_batch([*map(pa.array, zip(*rows), schema.types)], schema=schema)

    return steps.mapInArrow(walk, "conv_id long, depth long, node binary, n_bytes long, above array<array<binary>>, is_end boolean")


def subtree_totals(nodes: DataFrame, sums: list[str], deepest: int, band: int, level: int = 0) -> DataFrame:
    """Sum the columns ``sums`` over the subtree of each node: (node, sums).

    ``nodes`` has each node once, with ``above`` as band_ancestors gives it from
    list ``level`` on; ``deepest`` is the greatest depth, counted in nodes of this level.
    """
    totals = [F.sum(c).alias(c) for c in sums]
    starts_band = F.size("above") > level + 1
    within = F.when(starts_band | (F.size("above") == 0), F.array("node")).otherwise(
        F.array_append(F.get("above", F.lit(level)), F.col("node")))
    in_band = nodes.select(F.explode(within).alias("node"), *sums).groupBy("node").agg(*totals)
    if deepest < band:
        return in_band
    in_band = staged(in_band, "trie-band-totals")
    starts = nodes.where(starts_band).select("node", "above").join(in_band, "node")
    finished = subtree_totals(starts, sums, deepest // band, band, level + 1)
    passed_on = starts.select("node", F.get("above", F.lit(level)).alias("targets")).join(finished, "node").select(
        F.explode("targets").alias("node"), *sums)
    return in_band.unionByName(passed_on).groupBy("node").agg(*totals)


def id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ascending, comma-joined conv_ids: (node, ends_sha256).

    Ids are joined in chunks by range first.  A digest has to read a node's list in
    order, so one task streams the sorted chunks through it and holds one at a time.
    """
    chunks = ends.where("conv_id is not null").groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == current:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256(ids.encode())
            if done:
                yield pa.record_batch([*map(pa.array, zip(*done))], names=["node", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(
        digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text", band: int = BAND) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the empty one at depth 0.

    conv_id is the smallest id of the conversations that start with it and stands
    for the node, parent_conv_id for the node one turn shorter.  n_convs counts
    those conversations, n_children the next turns, n_leaves the childless nodes
    below (or the node itself).  saved_tokens is what its subtree saves when each
    prefix is computed once: bytes of a node's last text for every conversation but
    the first.  ends_sha256 is the digest of the ids of the conversations that end here.

    ``conversations`` may name conversations without any turn; they end at depth 0.
    Turns are sorted by ``order``, null first; equal ones by role, then in a fixed
    order.  A null role or text counts as empty.  Rows with a null key are one
    conversation, which counts but has no id to show.  An empty table gives no rows.
    """
    paths = staged(trie_paths(turns, conversations, key, order, role, text, band), "trie-paths")
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    nodes = paths.groupBy("node", "depth", "n_bytes", "above").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = staged(nodes.withColumn("parent", F.element_at(F.get("above", F.lit(0)), -1)), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes")}), "trie-figures")
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"], deepest, band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("uses"))
    named = joined_with_table(nodes.drop("n_leaves", "saved_tokens", "above"), parents, ["parent"])
    return named.join(totals, "node").join(id_list_digests(paths.where("is_end")), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
